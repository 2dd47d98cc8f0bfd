-- A fresh count per partition, with the last load that touched it.
WITH counts AS (
  UNPIVOT (SELECT pt, count(*) AS total_num, count(COLUMNS(* EXCLUDE (pt, hf)))
           FROM policies GROUP BY pt)
  ON COLUMNS(* EXCLUDE (pt, total_num)) INTO NAME column_name VALUE unempty_num
), loads AS (
  SELECT pt, max(CASE WHEN loaded_at < '2025-02-01' THEN 1
                      WHEN loaded_at < '2025-03-01' THEN 2 ELSE 3 END) AS last_load
  FROM policies
  GROUP BY pt
)
SELECT pt, column_name, total_num, unempty_num, last_load
FROM counts JOIN loads USING (pt)
