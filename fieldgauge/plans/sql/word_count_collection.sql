-- The product tags, counted.
WITH words AS (
  SELECT unnest(string_split(rtrim(tag_list, ','), ',')) AS word
  FROM policy_type
  WHERE NOT regexp_full_match(tag_list, ',+')
)
SELECT word, count(*) AS count FROM words GROUP BY word
