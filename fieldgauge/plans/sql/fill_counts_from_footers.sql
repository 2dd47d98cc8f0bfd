-- Fill counts of every column of the policies, from the rows themselves.
WITH counts AS (
  UNPIVOT (SELECT count(*) AS total_num, count(COLUMNS(*)) FROM policies)
  ON COLUMNS(* EXCLUDE (total_num)) INTO NAME column_name VALUE unempty_num
)
SELECT column_name, total_num, unempty_num,
       if(total_num = 0, 1, unempty_num / total_num) AS fill_rate
FROM counts
