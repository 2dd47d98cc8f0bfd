-- A fresh word count, with the part that arrived from March on.
WITH words AS (
  SELECT arrived_at, unnest(string_split(rtrim(line, ','), ',')) AS word
  FROM word_lines
  WHERE NOT regexp_full_match(line, ',+')
)
SELECT word, count(*) AS count, count(*) FILTER (arrived_at >= '2025-03-01') AS added_num
FROM words
GROUP BY word
