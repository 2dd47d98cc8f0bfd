-- Fill counts over each policy's current rows, and over all its rows.
WITH cells AS (
  UNPIVOT (
    SELECT policy_id AS policy,
           rank() OVER (PARTITION BY policy_id
                        ORDER BY version_no DESC NULLS LAST, loaded_at DESC) = 1 AS is_current,
           COLUMNS(* EXCLUDE (pt, hf)) IS NOT NULL
    FROM policies
  ) ON COLUMNS(* EXCLUDE (policy, is_current)) INTO NAME column_name VALUE filled
), per_policy AS (
  SELECT column_name, bool_or(filled AND is_current) AS filled_now, bool_or(filled) AS filled_ever
  FROM cells
  GROUP BY column_name, policy
)
SELECT column_name, count(filled_now) AS policy_num, count(*) FILTER (filled_now) AS unempty_num,
       count(*) FILTER (filled_ever AND NOT filled_now) AS recoverable_num
FROM (DESCRIBE SELECT * EXCLUDE (pt, hf) FROM policies) LEFT JOIN per_policy USING (column_name)
GROUP BY column_name
