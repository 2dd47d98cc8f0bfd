-- Score rows per name.
SELECT name, count(*)::INTEGER AS str_count FROM user_scores GROUP BY name
