-- Good and bad lines per file and cause.
WITH judged AS (
  SELECT file_name, line_id, split_part(line, ' ', 2) AS age,
         CASE WHEN age = '' THEN 'no_age'
              WHEN NOT regexp_full_match(age, '[+-]?[0-9]+') THEN 'bad_age'
              WHEN try_cast(age AS INTEGER) IS NULL THEN 'overflow'
              ELSE 'good' END AS verdict
  FROM people_lines
)
SELECT file_name, count(*) AS line_num,
       count(*) FILTER (verdict = 'good') AS good_num,
       count(*) FILTER (verdict = 'no_age') AS no_age_num,
       count(*) FILTER (verdict = 'bad_age') AS bad_age_num,
       count(*) FILTER (verdict = 'overflow') AS overflow_num,
       min(line_id) FILTER (verdict <> 'good') AS first_bad_line_id
FROM judged
GROUP BY file_name
