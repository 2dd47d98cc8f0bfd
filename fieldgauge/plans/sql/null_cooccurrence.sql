-- How often each two policy columns are null together.
WITH cells AS MATERIALIZED (
  UNPIVOT (SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (pt, hf)) IS NULL FROM policies)
  ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE missing
), padded AS (
  FROM cells
  UNION ALL
  SELECT 0, column_name, false FROM (DESCRIBE SELECT * EXCLUDE (pt, hf) FROM policies)
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
       count(*) FILTER (a.missing) AS empty_a, count(*) FILTER (b.missing) AS empty_b,
       count(*) FILTER (a.missing AND b.missing) AS empty_both,
       empty_both / nullif(count(*) FILTER (a.missing OR b.missing), 0) AS overlap
FROM padded a JOIN padded b ON a.row_no = b.row_no AND a.column_name < b.column_name
GROUP BY column_a, column_b
