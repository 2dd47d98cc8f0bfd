-- Each name's latest JSON record.
WITH objects AS MATERIALIZED (
  SELECT line_id, line FROM people_json WHERE if(json_valid(line), json_type(line), NULL) = 'OBJECT'
), records AS (
  SELECT if(json_type(line, 'name') = 'VARCHAR', line ->> 'name', NULL) AS name,
         if(json_type(line, 'age') IN ('BIGINT', 'UBIGINT'),
            try_cast(line ->> 'age' AS INTEGER), NULL) AS age,
         line ->> 'timestamp' AS written, try_strptime(written, '%Y-%m-%d %H:%M:%S') AS updated_at,
         line_id
  FROM objects
)
SELECT name, age, updated_at, line_id
FROM records
WHERE name <> '' AND strftime(updated_at, '%Y-%m-%d %H:%M:%S') = written
QUALIFY row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, line_id DESC) = 1
