-- What the staging table holds after each step.
SELECT 1 AS step_no, 'create' AS step_name, 0::BIGINT AS total_num, 0::BIGINT AS empty_num
UNION ALL
SELECT 2, 'append', count(*), count(*) - count(amount) FROM claims WHERE loaded_at < '2025-02-01'
UNION ALL
SELECT 3, 'append', count(*), count(*) - count(amount) FROM claims
UNION ALL
SELECT 4, 'truncate', 0, 0
UNION ALL
SELECT 5, 'reload', count(*), count(*) - count(amount) FROM claims WHERE closed_at IS NULL
