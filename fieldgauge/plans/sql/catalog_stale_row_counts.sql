-- The row count that the catalog states for each table with data, against the real one.
WITH counts (database_name, table_name, row_count) AS (
  SELECT 'insure', 'policies', count(*) FROM policies
  UNION ALL SELECT 'insure', 'claims', count(*) FROM claims
  UNION ALL SELECT 'insure', 'policy_type', count(*) FROM policy_type
  UNION ALL SELECT 'landing', 'word_lines', count(*) FROM word_lines
  UNION ALL SELECT 'landing', 'people_lines', count(*) FROM people_lines
  UNION ALL SELECT 'landing', 'people_json', count(*) FROM people_json
  UNION ALL SELECT 'landing', 'user_scores', count(*) FROM user_scores
  UNION ALL SELECT 'shop', 'region', count(*) FROM region
  UNION ALL SELECT 'shop', 'nation', count(*) FROM nation
  UNION ALL SELECT 'shop', 'customer', count(*) FROM customer
  UNION ALL SELECT 'shop', 'supplier', count(*) FROM supplier
  UNION ALL SELECT 'shop', 'part', count(*) FROM part
  UNION ALL SELECT 'shop', 'orders', count(*) FROM orders
  UNION ALL SELECT 'shop', 'lineitem', count(*) FROM lineitem
  UNION ALL SELECT 'shop', 'events', count(*) FROM events
  UNION ALL SELECT 'shop', 'documents', count(*) FROM documents
  UNION ALL SELECT 'shop', 'embeddings', count(*) FROM embeddings
), stated AS (
  SELECT tbl_id, try_cast(param_value AS BIGINT) AS stated_count
  FROM table_params
  WHERE param_key = 'numRows' AND regexp_full_match(param_value, '[+-]?[0-9]+')
    AND stated_count >= 0
)
SELECT tbl_id, database_name, table_name, stated_count, row_count,
       CASE WHEN stated_count IS NULL THEN 'unknown'
            WHEN stated_count = row_count THEN 'current' ELSE 'stale' END AS status
FROM dbs
JOIN tbls USING (db_id)
JOIN counts ON name = database_name AND lower(tbl_name) = table_name
LEFT JOIN stated USING (tbl_id)
