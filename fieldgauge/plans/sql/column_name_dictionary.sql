-- Each column name's uses, and its most used type and comment.
WITH uses AS (
  SELECT lower(column_name) AS column_name, lower(type_name) AS type_name,
         if(trim(comment, ' ') <> '', comment, NULL) AS comment
  FROM tbls JOIN sds USING (sd_id) JOIN columns_v2 USING (cd_id)
), weighed AS (
  SELECT *, count(type_name) OVER (PARTITION BY column_name, type_name) AS type_uses,
         count(comment) OVER (PARTITION BY column_name, comment) AS comment_uses
  FROM uses
)
SELECT column_name, count(*) AS use_num, count(DISTINCT type_name) AS type_num,
       first(type_name ORDER BY type_uses DESC, type_name) AS usual_type,
       count(*) - count(comment) AS uncommented_num,
       first(comment ORDER BY comment_uses DESC, comment) AS usual_comment
FROM weighed
GROUP BY column_name
