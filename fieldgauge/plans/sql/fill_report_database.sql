-- Non-null counts and unrounded saturation of the database 'insure'.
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
  SELECT database_name, table_name,
         coalesce(min(param_value) FILTER (param_key = 'comment'), min(param_value))
           AS table_comment,
         column_name, min(comment) AS column_comment, min(integer_idx)::BIGINT AS field_sort
  FROM entries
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
  ) ON COLUMNS(* EXCLUDE (table_name, total_num)) INTO NAME column_name VALUE unempty_num
), described AS (
  SELECT metadata.*, total_num, unempty_num, unempty_num / total_num * 100 AS percent,
         ltrim(replace(split_part(percent::VARCHAR, 'e', 1), '.', ''), '0') AS digits
  FROM metadata
  JOIN counts ON metadata.table_name = lower(counts.table_name)
             AND metadata.column_name = lower(counts.column_name)
  WHERE metadata.column_name <> 'hf'
)
SELECT * EXCLUDE (percent, digits),
       CASE WHEN unempty_num = total_num THEN '100.00'
            WHEN percent = 0 OR percent >= 0.001 THEN percent::VARCHAR
            ELSE digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                 || 'E' || floor(log10(percent))::INTEGER
       END || '%' AS saturation
FROM described
