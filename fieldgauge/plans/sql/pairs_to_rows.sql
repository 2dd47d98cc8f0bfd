-- One row per 'key:value' pair of the scores' attributes.
WITH pieces AS (
  SELECT score_id, unnest(string_split(rtrim(attrs, ';'), ';')) AS piece
  FROM user_scores
  WHERE NOT regexp_full_match(attrs, ';+')
), pairs AS (
  SELECT score_id,
         if(regexp_full_match(piece, ':+'), [], string_split(rtrim(piece, ':'), ':')) AS fields
  FROM pieces
)
SELECT score_id, fields[1] AS col1, fields[2] AS col2 FROM pairs
