-- Each day's verdict, and the rows that publishing it must yield.
WITH counts AS (
  SELECT pt, count(*) AS total_num,
         count(*) FILTER (holder_id IS NOT NULL AND type_id IS NOT NULL AND branch_code IS NOT NULL
                          AND premium IS NOT NULL AND start_date IS NOT NULL) AS complete_num
  FROM policies
  GROUP BY pt
)
SELECT *, CASE WHEN total_num < 3 THEN 'not_ready'
               WHEN 5 * complete_num < 4 * total_num THEN 'blocked'
               ELSE 'published' END AS verdict,
       if(verdict = 'published', complete_num, 0) AS published_num,
       if(verdict = 'published', total_num - complete_num, 0) AS quarantined_num
FROM counts
