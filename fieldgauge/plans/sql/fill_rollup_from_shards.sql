-- Fill counts of the policies per month and in all.
WITH counts AS (
  UNPIVOT (SELECT pt, hf, count(*) AS total_num, count(COLUMNS(* EXCLUDE (pt, hf)))
           FROM policies GROUP BY pt, hf)
  ON COLUMNS(* EXCLUDE (pt, hf, total_num)) INTO NAME column_name VALUE unempty_num
), levels AS (
  SELECT 'month' AS level, pt[:6] AS period, column_name, total_num, unempty_num FROM counts
  UNION ALL
  SELECT 'table', 'all', column_name, total_num, unempty_num
  FROM (DESCRIBE SELECT * EXCLUDE (pt, hf) FROM policies) LEFT JOIN counts USING (column_name)
)
SELECT level, period, column_name, count(total_num) AS shard_num,
       coalesce(sum(total_num), 0)::BIGINT AS total_num,
       coalesce(sum(unempty_num), 0)::BIGINT AS unempty_num,
       coalesce(sum(unempty_num) / sum(total_num), 1) AS fill_rate
FROM levels
GROUP BY ALL
