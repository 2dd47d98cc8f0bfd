-- Fill counts of four tables, two from each run.
WITH counts AS (
  UNPIVOT (
    SELECT 'policies' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM policies
    UNION ALL BY NAME
    SELECT 'claims' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM claims
    UNION ALL BY NAME
    SELECT 'policy_type' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM policy_type
    UNION ALL BY NAME
    SELECT 'user_scores' AS table_name, count(*) AS total_num, count(COLUMNS(*))
    FROM user_scores
  ) ON COLUMNS(* EXCLUDE (table_name, total_num)) INTO NAME column_name VALUE unempty_num
)
SELECT table_name, column_name, total_num, unempty_num,
       if(table_name IN ('claims', 'policies'), 1, 2) AS run_no
FROM counts
WHERE column_name NOT IN ('pt', 'hf')
