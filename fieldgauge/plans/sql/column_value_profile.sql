-- Distinct counts and ranges of the policies' text, integer and date columns.
WITH cells AS (
  SELECT column_name, column_type, value
  FROM (DESCRIBE policies)
  LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM policies)
             ON COLUMNS(*) INTO NAME column_name VALUE value) USING (column_name)
  WHERE column_type IN ('VARCHAR', 'TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'DATE')
), typed AS (
  SELECT *, if(column_type LIKE '%INT%', try_cast(value AS BIGINT), NULL) AS number FROM cells
)
SELECT column_name, count(value) AS unempty_num, count(DISTINCT value) AS distinct_num,
       coalesce(min(number)::VARCHAR, min(value)) AS min_value,
       coalesce(max(number)::VARCHAR, max(value)) AS max_value,
       max(length(value))::INTEGER AS max_length
FROM typed
GROUP BY column_name
