-- Each name's mean score; NaN without any.
SELECT name, coalesce(avg(score), 'NaN'::DOUBLE) AS avg_score FROM user_scores GROUP BY name
