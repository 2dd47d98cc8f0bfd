-- Nulls in every column of the policies.
WITH counts AS (
  UNPIVOT (SELECT count(*) AS total_num, count(COLUMNS(*))
           FROM policies)
  ON COLUMNS(* EXCLUDE (total_num)) INTO NAME column_name VALUE unempty_num
), positions AS (
  SELECT column_name, row_number() OVER () - 1 AS field_sort FROM (DESCRIBE policies)
)
SELECT column_name, field_sort, total_num, total_num - unempty_num AS empty_num, unempty_num,
       if(total_num = 0, 1, unempty_num / total_num) AS fill_rate
FROM counts JOIN positions USING (column_name)
