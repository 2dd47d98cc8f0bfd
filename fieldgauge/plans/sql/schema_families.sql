-- Families of column lists, as the transitive closure of near copies.
WITH RECURSIVE names AS (
  SELECT *, count(*) OVER (PARTITION BY cd_id) AS size
  FROM (SELECT DISTINCT cd_id, lower(column_name) AS name FROM columns_v2)
  QUALIFY size >= 5
), pairs AS (
  SELECT a.cd_id AS cd_id_a, b.cd_id AS cd_id_b,
         count(*) / (a.size + b.size - count(*)) AS similarity
  FROM names a JOIN names b USING (name)
  GROUP BY a.cd_id, b.cd_id, a.size, b.size
  HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
  SELECT cd_id_a AS cd_id, cd_id_b AS kin FROM pairs
  UNION
  SELECT cd_id, cd_id_b FROM reached JOIN pairs ON cd_id_a = kin
)
SELECT cd_id, min(kin) AS family_id, count(*) AS family_size
FROM reached
GROUP BY cd_id
