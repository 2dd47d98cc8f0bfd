-- For each drop in a fill rate, the source system that added the most to it.
WITH counts AS (
  UNPIVOT (SELECT pt, source_system AS source, count(*) AS total_num,
                  count(COLUMNS(* EXCLUDE (pt, hf)))
           FROM policies GROUP BY pt, source_system)
  ON COLUMNS(* EXCLUDE (pt, source, total_num)) INTO NAME column_name VALUE unempty_num
), days AS (
  SELECT pt, column_name, sum(total_num) AS total, sum(unempty_num) AS filled
  FROM counts
  GROUP BY ALL
), drops AS (
  SELECT *, sum(total) OVER recent AS base_total, sum(filled) OVER recent AS base_filled
  FROM days
  WINDOW recent AS (PARTITION BY column_name ORDER BY pt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
  QUALIFY 5 * (base_filled * total - filled * base_total) >= base_total * total
), sources AS (
  SELECT *, sum(unempty_num) OVER recent / sum(total_num) OVER recent AS usual_rate
  FROM counts
  WINDOW recent AS (PARTITION BY column_name, source
                    ORDER BY pt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT pt, column_name, filled / total AS fill_rate, base_filled / base_total AS base_rate,
       source AS source_system, unempty_num / total_num AS source_rate,
       total_num * base_rate - unempty_num AS lost_num, source_rate - usual_rate AS rate_change
FROM drops JOIN sources USING (pt, column_name)
QUALIFY row_number() OVER (PARTITION BY pt, column_name
                           ORDER BY lost_num DESC, source NULLS FIRST) = 1
