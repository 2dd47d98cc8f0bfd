-- The fill rate of each key in the scores' attributes.
WITH pieces AS (
  SELECT row_no, unnest(string_split(attrs, ';')) AS piece
  FROM (SELECT row_number() OVER () AS row_no, attrs FROM user_scores)
), pairs AS (
  SELECT row_no, split_part(piece, ':', 1) AS attr_key, split_part(piece, ':', 2) AS value
  FROM pieces
)
SELECT attr_key, (SELECT count(*) FROM user_scores) AS total_num,
       count(DISTINCT row_no) AS present_num,
       count(DISTINCT row_no) FILTER (value <> '') AS unempty_num,
       count(DISTINCT value) FILTER (value <> '') AS distinct_num,
       unempty_num / (SELECT count(*) FROM user_scores) AS fill_rate
FROM pairs
WHERE attr_key <> ''
GROUP BY attr_key
