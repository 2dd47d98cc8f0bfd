-- Days until a partition had 99% of its rows, and all of them.
WITH delays AS (
  SELECT pt,
         if(regexp_full_match(pt, '[0-9]{8}'),
            loaded_at::DATE - try_strptime(pt, '%Y%m%d')::DATE, NULL)::INTEGER AS delay,
         row_number() OVER (PARTITION BY pt ORDER BY loaded_at) AS place,
         count(*) OVER (PARTITION BY pt) AS total_num
  FROM policies
)
SELECT pt, total_num, count(*) FILTER (delay > 0) AS late_num,
       min(delay) FILTER (100 * place >= 99 * total_num) AS settled_after,
       max(delay) AS complete_after
FROM delays
GROUP BY pt, total_num
