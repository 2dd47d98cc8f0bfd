-- Null counts of the database 'insure', with columns numbered by name.
WITH entries AS (
  SELECT name AS database_name, lower(tbl_name) AS table_name, tbl_id, param_key, param_value,
         lower(column_name) AS column_name, column_name AS written_name, comment, integer_idx
  FROM dbs
  JOIN tbls USING (db_id)
  JOIN table_params USING (tbl_id)
  JOIN sds USING (sd_id)
  JOIN columns_v2 USING (cd_id)
  WHERE name = 'insure'
    AND tbl_name NOT LIKE 'temp_%' AND tbl_name NOT LIKE 'select_sql_temp_table%'
), metadata AS (
  SELECT database_name, table_name, param_value AS table_comment,
         column_name, comment AS column_comment
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY database_name, table_name, column_name
                             ORDER BY param_value NULLS FIRST, comment DESC NULLS LAST) = 1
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
  ) ON COLUMNS(* EXCLUDE (table_name, total_num)) INTO NAME column_name VALUE unempty_num
)
SELECT metadata.*, row_number() OVER (PARTITION BY table_name ORDER BY column_name) AS field_sort,
       total_num, total_num - unempty_num AS empty_num,
       CASE WHEN total_num = 0 THEN '100.00%'
            ELSE round((unempty_num / total_num * 100)::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE || '%'
       END AS saturation
FROM metadata JOIN counts USING (table_name, column_name)
WHERE column_name <> 'pt'
