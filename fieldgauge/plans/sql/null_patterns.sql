-- Policies counted by their combination of null columns.
WITH cells AS MATERIALIZED (
  UNPIVOT (SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (pt, hf)) IS NULL FROM policies)
  ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE missing
), positions AS (
  SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE policies)
), patterns AS (
  SELECT coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (missing), '') AS pattern,
         count(*) FILTER (missing)::INTEGER AS empty_column_num
  FROM cells JOIN positions USING (column_name)
  GROUP BY row_no
)
SELECT pattern, empty_column_num, count(*) AS count,
       count(*) / (SELECT count(*) FROM policies) AS share
FROM patterns
GROUP BY pattern, empty_column_num
