-- Every score row with '_tag' appended to its name.
SELECT coalesce(name, 'null') || '_tag' AS name, age, score FROM user_scores
