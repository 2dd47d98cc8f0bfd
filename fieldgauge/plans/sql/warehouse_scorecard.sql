-- Completeness per table across three databases.
WITH entries AS (
  SELECT name AS database_name, lower(tbl_name) AS table_name, tbl_id, param_key, param_value,
         lower(column_name) AS column_name, column_name AS written_name, comment, integer_idx
  FROM dbs
  JOIN tbls USING (db_id)
  JOIN table_params USING (tbl_id)
  JOIN sds USING (sd_id)
  JOIN columns_v2 USING (cd_id)
  WHERE lower(column_name) NOT IN ('pt', 'hf')
), counts AS (
  UNPIVOT (
    SELECT 'policies' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM policies
    UNION ALL BY NAME
    SELECT 'claims' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM claims
    UNION ALL BY NAME
    SELECT 'policy_type' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM policy_type
    UNION ALL BY NAME
    SELECT 'word_lines' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM word_lines
    UNION ALL BY NAME
    SELECT 'people_lines' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM people_lines
    UNION ALL BY NAME
    SELECT 'people_json' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM people_json
    UNION ALL BY NAME
    SELECT 'user_scores' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM user_scores
    UNION ALL BY NAME
    SELECT 'region' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM region
    UNION ALL BY NAME
    SELECT 'nation' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM nation
    UNION ALL BY NAME
    SELECT 'customer' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM customer
    UNION ALL BY NAME
    SELECT 'supplier' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM supplier
    UNION ALL BY NAME
    SELECT 'part' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM part
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM orders
    UNION ALL BY NAME
    SELECT 'lineitem' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM lineitem
    UNION ALL BY NAME
    SELECT 'events' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM events
    UNION ALL BY NAME
    SELECT 'documents' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM documents
    UNION ALL BY NAME
    SELECT 'embeddings' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM embeddings
  ) ON COLUMNS(* EXCLUDE (table_name, total_num)) INTO NAME column_name VALUE unempty_num
), owned AS (
  SELECT *, total_num - unempty_num AS empty_num,
         CASE WHEN table_name IN ('policies', 'claims', 'policy_type') THEN 'insure'
              WHEN table_name IN ('word_lines', 'people_lines', 'people_json', 'user_scores')
              THEN 'landing' ELSE 'shop' END AS database_name
  FROM counts
)
SELECT database_name, table_name, total_num, count(*) AS column_num,
       count(*) FILTER (empty_num = 0) AS full_column_num, sum(empty_num)::BIGINT AS empty_cell_num,
       if(total_num = 0, 1, 1 - sum(empty_num) / (total_num * count(*))) AS fill_rate,
       first(column_name ORDER BY empty_num DESC, column_name) FILTER (empty_num > 0)
         AS worst_column
FROM owned SEMI JOIN entries USING (database_name, table_name, column_name)
GROUP BY database_name, table_name, total_num
