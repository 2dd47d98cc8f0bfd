-- The names of the score feed, counted.
SELECT name AS value, count(*) AS count FROM user_scores GROUP BY name
