-- The top-level fields of the JSON lines.
WITH objects AS MATERIALIZED (
  SELECT line_id, line FROM people_json WHERE if(json_valid(line), json_type(line), NULL) = 'OBJECT'
), members AS (
  SELECT key AS field_name,
         CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
              WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind
  FROM objects, json_each(line)
  QUALIFY row_number() OVER (PARTITION BY line_id, key ORDER BY id DESC) = 1
)
SELECT field_name, (SELECT count(*) FROM objects) AS total_num, count(*) AS present_num,
       count(*) FILTER (kind <> 'null') AS unempty_num,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
FROM members
GROUP BY field_name
