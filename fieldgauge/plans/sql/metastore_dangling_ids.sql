-- How often the ids that link the metastore's tables point at nothing.
SELECT 'tbls' AS table_name, 'db_id' AS column_name, count(*) AS total_num,
       count(*) - count(id) AS empty_num, count(*) FILTER (found) AS matched_num,
       count(id) FILTER (NOT found) AS orphan_num,
       count(DISTINCT id) FILTER (NOT found) AS orphan_key_num
FROM (SELECT db_id AS id, EXISTS (FROM dbs t WHERE t.db_id = s.db_id) AS found
      FROM tbls s)
UNION ALL
SELECT 'tbls' AS table_name, 'sd_id' AS column_name, count(*) AS total_num,
       count(*) - count(id) AS empty_num, count(*) FILTER (found) AS matched_num,
       count(id) FILTER (NOT found) AS orphan_num,
       count(DISTINCT id) FILTER (NOT found) AS orphan_key_num
FROM (SELECT sd_id AS id, EXISTS (FROM sds t WHERE t.sd_id = s.sd_id) AS found
      FROM tbls s)
UNION ALL
SELECT 'table_params' AS table_name, 'tbl_id' AS column_name, count(*) AS total_num,
       count(*) - count(id) AS empty_num, count(*) FILTER (found) AS matched_num,
       count(id) FILTER (NOT found) AS orphan_num,
       count(DISTINCT id) FILTER (NOT found) AS orphan_key_num
FROM (SELECT tbl_id AS id, EXISTS (FROM tbls t WHERE t.tbl_id = s.tbl_id) AS found
      FROM table_params s)
UNION ALL
SELECT 'sds' AS table_name, 'cd_id' AS column_name, count(*) AS total_num,
       count(*) - count(id) AS empty_num, count(*) FILTER (found) AS matched_num,
       count(id) FILTER (NOT found) AS orphan_num,
       count(DISTINCT id) FILTER (NOT found) AS orphan_key_num
FROM (SELECT cd_id AS id, EXISTS (FROM columns_v2 t WHERE t.cd_id = s.cd_id) AS found
      FROM sds s)
