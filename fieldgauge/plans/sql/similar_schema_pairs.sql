-- All pairs of nearly equal column lists, by brute force.
WITH names AS (
  SELECT *, count(*) OVER (PARTITION BY cd_id) AS size
  FROM (SELECT DISTINCT cd_id, lower(column_name) AS name FROM columns_v2)
  QUALIFY size >= 5
), pairs AS (
  SELECT a.cd_id AS cd_id_a, b.cd_id AS cd_id_b,
         count(*) / (a.size + b.size - count(*)) AS similarity
  FROM names a JOIN names b USING (name)
  GROUP BY a.cd_id, b.cd_id, a.size, b.size
  HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT * FROM pairs WHERE cd_id_a < cd_id_b
