-- People and their mean score per upper-cased name.
WITH people AS (
  SELECT split_part(line, ' ', 1) AS name,
         try_cast(split_part(line, ' ', 2) AS INTEGER) AS age
  FROM people_lines
  WHERE regexp_full_match(split_part(line, ' ', 2), '[+-]?[0-9]+') AND age IS NOT NULL
), persons AS (
  SELECT upper(replace(name, 'ß', 'SS')) AS name_upper, count(*) AS person_num
  FROM people
  GROUP BY ALL
), results AS (
  SELECT coalesce(upper(replace(name, 'ß', 'SS')), '') AS name_upper,
         count(*) AS score_num, avg(score) AS avg_score
  FROM (SELECT DISTINCT score_id, name, score FROM user_scores WHERE NOT isnan(score))
  GROUP BY ALL
)
SELECT name_upper, person_num, coalesce(score_num, 0) AS score_num, avg_score
FROM persons LEFT JOIN results USING (name_upper)
