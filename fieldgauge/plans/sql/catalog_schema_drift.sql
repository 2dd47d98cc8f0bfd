-- The watched tables' catalogued columns against their real ones.
WITH catalogued AS (
  SELECT lower(tbl_name) AS table_name, lower(column_name) AS column_name,
         min(lower(type_name)) AS catalog_type
  FROM dbs JOIN tbls USING (db_id) JOIN sds USING (sd_id) JOIN columns_v2 USING (cd_id)
  WHERE (name = 'insure' AND lower(tbl_name) IN ('policies', 'claims', 'policy_type'))
     OR (name = 'landing' AND lower(tbl_name) = 'user_scores')
  GROUP BY ALL
), described AS (
  SELECT 'policies' AS table_name, column_name, column_type FROM (DESCRIBE policies)
  UNION ALL
  SELECT 'claims' AS table_name, column_name, column_type FROM (DESCRIBE claims)
  UNION ALL
  SELECT 'policy_type' AS table_name, column_name, column_type FROM (DESCRIBE policy_type)
  UNION ALL
  SELECT 'user_scores' AS table_name, column_name, column_type FROM (DESCRIBE user_scores)
), actual AS (
  SELECT table_name, lower(column_name) AS column_name,
         lower(column_type).replace('varchar', 'string').replace('integer', 'int')
           .regexp_replace('^(.*)\[\]$', 'array<\1>')
           .regexp_replace('^struct\((.*)\)$', 'struct<\1>')
           .replace(', ', ',').replace(' ', ':') AS actual_type
  FROM described
)
SELECT table_name, column_name, catalog_type, actual_type,
       CASE WHEN actual.column_name IS NULL THEN 'catalog_only'
            WHEN catalogued.column_name IS NULL THEN 'data_only'
            WHEN catalog_type = actual_type THEN 'same'
            ELSE 'type_differs' END AS status
FROM catalogued FULL JOIN actual USING (table_name, column_name)
