-- How often three foreign keys are null, resolve, or point at nothing.
SELECT 'claims' AS table_name, 'policy_id' AS column_name, count(*) AS total_num,
       count(*) - count(id) AS empty_num, count(*) FILTER (found) AS matched_num,
       count(id) FILTER (NOT found) AS orphan_num,
       count(DISTINCT id) FILTER (NOT found) AS orphan_key_num
FROM (SELECT policy_id AS id, EXISTS (FROM policies t WHERE t.policy_id = s.policy_id) AS found
      FROM claims s)
UNION ALL
SELECT 'claims' AS table_name, 'holder_id' AS column_name, count(*) AS total_num,
       count(*) - count(id) AS empty_num, count(*) FILTER (found) AS matched_num,
       count(id) FILTER (NOT found) AS orphan_num,
       count(DISTINCT id) FILTER (NOT found) AS orphan_key_num
FROM (SELECT holder_id AS id, EXISTS (FROM policies t WHERE t.holder_id = s.holder_id) AS found
      FROM claims s)
UNION ALL
SELECT 'policies' AS table_name, 'type_id' AS column_name, count(*) AS total_num,
       count(*) - count(id) AS empty_num, count(*) FILTER (found) AS matched_num,
       count(id) FILTER (NOT found) AS orphan_num,
       count(DISTINCT id) FILTER (NOT found) AS orphan_key_num
FROM (SELECT type_id AS id, EXISTS (FROM policy_type t WHERE t.type_id = s.type_id) AS found
      FROM policies s)
