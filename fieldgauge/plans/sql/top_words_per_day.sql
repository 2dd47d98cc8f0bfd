-- Each day's ten most frequent words.
WITH words AS (
  SELECT arrived_at, line_id, unnest(string_split(rtrim(line, ','), ',')) AS word
  FROM word_lines
  WHERE NOT regexp_full_match(line, ',+')
), counts AS (
  SELECT arrived_at::DATE AS day, word, count(*) AS count, count(DISTINCT line_id) AS line_num
  FROM words
  GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count DESC, word)::INTEGER AS rank,
       word, count, line_num
FROM counts
QUALIFY rank <= 10
