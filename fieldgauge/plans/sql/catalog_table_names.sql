-- The tables that reports would profile, with their width.
WITH entries AS (
  SELECT name AS database_name, lower(tbl_name) AS table_name, tbl_id, param_key, param_value,
         lower(column_name) AS column_name, column_name AS written_name, comment, integer_idx
  FROM dbs
  JOIN tbls USING (db_id)
  JOIN table_params USING (tbl_id)
  JOIN sds USING (sd_id)
  JOIN columns_v2 USING (cd_id)
  WHERE tbl_name NOT LIKE 'temp_%' AND tbl_name NOT LIKE 'select_sql_temp_table%'
)
SELECT database_name, table_name, count(DISTINCT column_name) AS column_num
FROM entries
GROUP BY ALL
