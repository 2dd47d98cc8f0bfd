-- The text and integer columns of the insurance tables that share values across tables.
WITH types AS (
  SELECT 'policies' AS table_name, column_name, column_type FROM (DESCRIBE policies)
  UNION ALL SELECT 'claims', column_name, column_type FROM (DESCRIBE claims)
  UNION ALL SELECT 'policy_type', column_name, column_type FROM (DESCRIBE policy_type)
), cells AS (
  SELECT 'policies' AS table_name, *
  FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM policies) ON COLUMNS(*))
  UNION ALL
  SELECT 'claims', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM claims) ON COLUMNS(*))
  UNION ALL
  SELECT 'policy_type', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM policy_type) ON COLUMNS(*))
), counted AS (
  SELECT types.table_name, column_name, column_type = 'VARCHAR' AS is_text, value, count(*) AS n
  FROM cells JOIN types ON cells.table_name = types.table_name AND name = column_name
  WHERE column_type IN ('VARCHAR', 'TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
  GROUP BY ALL
), held AS (
  SELECT *, count(*) OVER whole AS distinct_num, max(n) OVER whole = 1 AS is_unique
  FROM counted
  WINDOW whole AS (PARTITION BY table_name, column_name)
)
SELECT a.table_name, a.column_name, b.table_name AS target_table, b.column_name AS target_column,
       a.distinct_num, b.distinct_num AS target_distinct_num, count(*) AS shared_num,
       count(*) / a.distinct_num AS coverage, b.is_unique AS target_unique
FROM held a JOIN held b USING (is_text, value)
WHERE a.table_name <> b.table_name
GROUP BY 1, 2, 3, 4, 5, 6, 9
