-- For each uncommented column, the most used comment of its name.
WITH usual AS (
  SELECT lower(column_name) AS folded_name, comment AS suggested_comment
  FROM tbls JOIN sds USING (sd_id) JOIN columns_v2 USING (cd_id)
  WHERE trim(comment, ' ') <> ''
  GROUP BY folded_name, comment
  QUALIFY row_number() OVER (PARTITION BY folded_name ORDER BY count(*) DESC, comment) = 1
)
SELECT cd_id, column_name, suggested_comment
FROM columns_v2 JOIN usual ON lower(column_name) = folded_name
WHERE coalesce(trim(comment, ' '), '') = ''
