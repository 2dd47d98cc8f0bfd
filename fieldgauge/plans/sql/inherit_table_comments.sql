-- Comments handed down from commented tables to their uncommented copies.
WITH RECURSIVE own AS (
  SELECT tbl_id, param_value AS table_comment
  FROM table_params
  WHERE param_key = 'comment' AND trim(param_value, ' ') <> ''
), copies AS (
  SELECT p.tbl_id, min(t.tbl_id) AS source_id
  FROM table_params p
  JOIN (FROM tbls JOIN dbs USING (db_id)) t ON p.param_value = t.name || '.' || t.tbl_name
  WHERE param_key = 'copied_from' AND p.tbl_id NOT IN (SELECT tbl_id FROM own)
  GROUP BY p.tbl_id
), inherited AS (
  SELECT tbl_id, table_comment, tbl_id AS from_tbl_id, 0 AS hops FROM own
  UNION ALL
  SELECT copies.tbl_id, table_comment, from_tbl_id, hops + 1
  FROM inherited JOIN copies ON copies.source_id = inherited.tbl_id
)
SELECT tbl_id, table_comment, from_tbl_id, hops
FROM tbls LEFT JOIN inherited USING (tbl_id)
