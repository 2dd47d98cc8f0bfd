-- Each watched table's catalog-only columns against its data-only ones.
WITH catalogued AS (
  SELECT lower(tbl_name) AS table_name, lower(column_name) AS column_name,
         min(lower(type_name)) AS catalog_type
  FROM dbs JOIN tbls USING (db_id) JOIN sds USING (sd_id) JOIN columns_v2 USING (cd_id)
  WHERE (name = 'insure' AND lower(tbl_name) IN ('policies', 'claims', 'policy_type'))
     OR (name = 'landing' AND lower(tbl_name) = 'user_scores')
  GROUP BY ALL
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
    SELECT 'user_scores' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM user_scores
  ) ON COLUMNS(* EXCLUDE (table_name, total_num)) INTO NAME column_name VALUE unempty_num
)
SELECT table_name, gone.column_name AS catalog_column, added.column_name AS data_column,
       levenshtein(catalog_column, data_column)::INTEGER AS distance, total_num, unempty_num
FROM (FROM catalogued ANTI JOIN counts USING (table_name, column_name)) gone
JOIN (FROM counts ANTI JOIN catalogued USING (table_name, column_name)) added USING (table_name)
