-- Column metadata merged under upper-case names.
WITH entries AS (
  SELECT name AS database_name, upper(replace(tbl_name, 'ß', 'SS')) AS table_name,
         tbl_id, param_key, param_value,
         upper(replace(column_name, 'ß', 'SS')) AS column_name,
         column_name AS written_name, comment, integer_idx
  FROM dbs
  JOIN tbls USING (db_id)
  JOIN table_params USING (tbl_id)
  JOIN sds USING (sd_id)
  JOIN columns_v2 USING (cd_id)
  WHERE tbl_name NOT LIKE 'temp_%' AND tbl_name NOT LIKE 'select_sql_temp_table%'
)
SELECT database_name, table_name, min(param_value) FILTER (param_key = 'comment') AS table_comment,
       column_name, min(comment) AS column_comment, min(integer_idx)::BIGINT AS field_sort,
       count(DISTINCT (tbl_id, written_name)) AS merged_num
FROM entries
GROUP BY ALL
