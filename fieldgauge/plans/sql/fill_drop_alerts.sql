-- Days whose fill rate lies a fifth below that of the seven days before.
WITH counts AS (
  UNPIVOT (SELECT pt, count(*) AS total_num, count(COLUMNS(* EXCLUDE (pt, hf)))
           FROM policies GROUP BY pt)
  ON COLUMNS(* EXCLUDE (pt, total_num)) INTO NAME column_name VALUE unempty_num
), based AS (
  SELECT *, sum(total_num) OVER recent AS base_total, sum(unempty_num) OVER recent AS base_filled
  FROM counts
  WINDOW recent AS (PARTITION BY column_name ORDER BY pt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT pt, column_name, total_num, unempty_num / total_num AS fill_rate,
       base_filled / base_total AS base_rate
FROM based
WHERE 5 * (base_filled * total_num - unempty_num * base_total) >= base_total * total_num
