-- Columns whose fill rate differs by a hundredth between the rows loaded before and from March.
WITH counts AS (
  UNPIVOT (
    SELECT 'policies' AS table_name, false AS later, count(*) AS total_num, count(COLUMNS(*))
    FROM policies WHERE loaded_at < '2025-03-01'
    UNION ALL BY NAME
    SELECT 'policies' AS table_name, true AS later, count(*) AS total_num, count(COLUMNS(*))
    FROM policies WHERE loaded_at >= '2025-03-01'
    UNION ALL BY NAME
    SELECT 'claims' AS table_name, false AS later, count(*) AS total_num, count(COLUMNS(*))
    FROM claims WHERE loaded_at < '2025-03-01'
    UNION ALL BY NAME
    SELECT 'claims' AS table_name, true AS later, count(*) AS total_num, count(COLUMNS(*))
    FROM claims WHERE loaded_at >= '2025-03-01'
  ) ON COLUMNS(* EXCLUDE (table_name, later, total_num)) INTO NAME column_name VALUE unempty_num
), rates AS (
  SELECT *, greatest(total_num, 1)::HUGEINT AS total, if(total_num = 0, 1, unempty_num) AS filled
  FROM counts
)
SELECT table_name, column_name, a.filled / a.total AS rate_before, b.filled / b.total AS rate_after,
       if(rate_after < rate_before, 'emptier', 'fuller') AS change
FROM rates a JOIN rates b USING (table_name, column_name)
WHERE NOT a.later AND b.later
  AND 100 * abs(a.filled * b.total - b.filled * a.total) >= a.total * b.total
