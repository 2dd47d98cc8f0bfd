-- Documented tables and columns per database.
WITH tables AS (
  SELECT tbls.*, param_value AS table_comment
  FROM tbls LEFT JOIN (FROM table_params WHERE param_key = 'comment') USING (tbl_id)
  WHERE tbl_name NOT LIKE 'temp_%' AND tbl_name NOT LIKE 'select_sql_temp_table%'
)
SELECT name AS database_name, count(DISTINCT tbl_id) AS table_num,
       count(DISTINCT tbl_id) FILTER (trim(table_comment, ' ') <> '') AS commented_table_num,
       count(column_name) AS column_num,
       count(*) FILTER (trim(comment, ' ') <> '') AS commented_column_num,
       commented_column_num / nullif(column_num, 0) AS column_rate
FROM dbs
LEFT JOIN tables USING (db_id)
LEFT JOIN sds USING (sd_id)
LEFT JOIN columns_v2 USING (cd_id)
GROUP BY db_id, name
