-- The number and trimmed mean of the finite scores: per name, of all rows, and of none.
WITH scores AS (
  SELECT name, if(isfinite(score), score, NULL) AS score FROM user_scores
), levels AS (
  SELECT if(grouping(name) = 0, 'name', 'all') AS level, name, count(score) AS score_num,
         sum(score) - min(score) - max(score) AS middle
  FROM scores
  GROUP BY ROLLUP (name)
  UNION ALL
  SELECT 'none', NULL, 0, NULL
)
SELECT level, name, score_num,
       if(score_num < 3, 'NaN'::DOUBLE, middle / (score_num - 2)) AS trimmed_mean
FROM levels
