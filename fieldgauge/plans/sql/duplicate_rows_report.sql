-- Repeated rows and reused keys of three tables.
WITH keys (table_name, copies, variants) AS (
  SELECT 'policies', count(*), count(DISTINCT policies) FROM policies GROUP BY policy_id, version_no
  UNION ALL
  SELECT 'claims', count(*), count(DISTINCT claims) FROM claims GROUP BY claim_id
  UNION ALL
  SELECT 'user_scores', count(*), count(DISTINCT user_scores) FROM user_scores GROUP BY score_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS total_num,
       coalesce(sum(variants), 0)::BIGINT AS distinct_num, count(copies) AS key_num,
       count(*) FILTER (variants > 1) AS conflict_num
FROM (VALUES ('policies'), ('claims'), ('user_scores')) tables (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
