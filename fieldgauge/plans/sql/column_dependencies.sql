-- For each ordered pair of claims columns, how far the first determines the second.
WITH cells AS (
  FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM claims)
  UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
), together AS (
  SELECT a.name AS determinant, b.name AS dependent, a.value, b.value AS other, count(*) AS n
  FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.name <> b.name
  WHERE a.value IS NOT NULL
  GROUP BY ALL
), per_value AS (
  SELECT determinant, dependent, sum(n) FILTER (other IS NOT NULL) AS filled,
         max(n) FILTER (other IS NOT NULL) AS majority, count(other) AS choices,
         sum(n) FILTER (other IS NULL) AS gaps
  FROM together
  GROUP BY determinant, dependent, value
), pairs AS (
  SELECT a.column_name AS determinant, b.column_name AS dependent
  FROM (DESCRIBE claims) a JOIN (DESCRIBE claims) b ON a.column_name <> b.column_name
)
SELECT determinant, dependent, coalesce(sum(filled), 0)::BIGINT AS both_num,
       count(filled) AS group_num, coalesce(sum(filled - majority), 0)::BIGINT AS violation_num,
       coalesce(sum(gaps) FILTER (choices = 1), 0)::BIGINT AS fillable_num
FROM pairs LEFT JOIN per_value USING (determinant, dependent)
GROUP BY ALL
