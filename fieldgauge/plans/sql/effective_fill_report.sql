-- Text values split into null, blank, placeholder and real.
WITH cells AS (
  SELECT 'policies' AS table_name, column_name, (SELECT count(*) FROM policies) AS total_num, value
  FROM (DESCRIBE policies)
  LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM policies)
             ON COLUMNS(*) INTO NAME column_name VALUE value) USING (column_name)
  WHERE column_type = 'VARCHAR'
  UNION ALL
  SELECT 'claims' AS table_name, column_name, (SELECT count(*) FROM claims) AS total_num, value
  FROM (DESCRIBE claims)
  LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM claims)
             ON COLUMNS(*) INTO NAME column_name VALUE value) USING (column_name)
  WHERE column_type = 'VARCHAR'
), stripped AS (
  SELECT *, translate(trim(value, ' '), 'AEKLNOUW', 'aeklnouw') AS text FROM cells
)
SELECT table_name, column_name, total_num, total_num - count(text) AS null_num,
       count(*) FILTER (text = '') AS blank_num,
       count(*) FILTER (text IN ('null', 'none', 'n/a', 'unknown', '-', '\n')) AS placeholder_num,
       total_num - null_num - blank_num - placeholder_num AS real_num,
       if(total_num = 0, 1, real_num / total_num) AS fill_rate
FROM stripped
GROUP BY table_name, column_name, total_num
