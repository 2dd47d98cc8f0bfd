-- Sets of columns that are often null together, grown one column at a time.
WITH RECURSIVE cells AS MATERIALIZED (
  UNPIVOT (SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (pt, hf)) IS NULL FROM policies)
  ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE missing
), gaps AS (
  SELECT row_no, column_name
  FROM cells
  QUALIFY missing AND 5 * count(*) FILTER (missing) OVER (PARTITION BY column_name)
                      <= 4 * (SELECT count(*) FROM policies)
), sets AS (
  SELECT DISTINCT row_no, []::VARCHAR[] AS names FROM gaps
  UNION ALL
  SELECT row_no, list_append(names, column_name)
  FROM sets JOIN gaps USING (row_no)
  WHERE column_name > coalesce(names[-1], '')
  QUALIFY 50 * count(*) OVER (PARTITION BY names, column_name) >= (SELECT count(*) FROM policies)
)
SELECT array_to_string(names, ',') AS column_set, len(names)::INTEGER AS set_size, count(*) AS count
FROM sets
WHERE len(names) > 0
GROUP BY names
