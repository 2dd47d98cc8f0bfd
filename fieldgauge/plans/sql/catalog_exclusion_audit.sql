-- Catalogued tables that reports leave out, with the first reason.
WITH judged AS (
  SELECT tbl_id, name AS database_name, tbl_name AS table_name,
         CASE WHEN name IS NULL THEN 'no_database'
              WHEN tbl_name LIKE 'temp_%' OR tbl_name LIKE 'select_sql_temp_table%' THEN 'scratch'
              WHEN NOT EXISTS (FROM table_params p WHERE p.tbl_id = t.tbl_id) THEN 'no_params'
              WHEN NOT EXISTS (FROM sds s WHERE s.sd_id = t.sd_id) THEN 'no_storage'
              WHEN NOT EXISTS (FROM sds s JOIN columns_v2 USING (cd_id) WHERE s.sd_id = t.sd_id)
              THEN 'no_columns'
         END AS reason
  FROM tbls t LEFT JOIN dbs USING (db_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
