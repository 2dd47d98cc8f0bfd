-- Every policy column's fill rate per daily partition.
WITH counts AS (
  UNPIVOT (SELECT pt, count(*) AS total_num, count(COLUMNS(* EXCLUDE (pt, hf)))
           FROM policies GROUP BY pt)
  ON COLUMNS(* EXCLUDE (pt, total_num)) INTO NAME column_name VALUE unempty_num
)
SELECT pt, column_name, total_num, unempty_num, unempty_num / total_num AS fill_rate
FROM counts
