-- The ten most frequent values of every text column of the policies.
WITH cells AS (
  SELECT 'policies' AS table_name, column_name, column_type, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM policies)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  JOIN (DESCRIBE policies) USING (column_name)
  WHERE column_type = 'VARCHAR' AND value IS NOT NULL
), counts AS (
  SELECT column_name, value, count(*) AS count FROM cells GROUP BY ALL
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value)::INTEGER AS rank,
       value, count, count / sum(count) OVER (PARTITION BY column_name) AS share
FROM counts
QUALIFY rank <= 10
