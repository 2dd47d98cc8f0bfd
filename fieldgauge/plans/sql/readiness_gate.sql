-- Whether each insurance table has three rows.
WITH counts (table_name, row_count) AS (
  SELECT 'policy_type', count(*) FROM policy_type
  UNION ALL SELECT 'policies', count(*) FROM policies
  UNION ALL SELECT 'claims', count(*) FROM claims
)
SELECT *, 3::BIGINT AS min_rows, row_count >= 3 AS ready FROM counts
