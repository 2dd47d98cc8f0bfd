-- Values of five policy columns, counted by their text.
WITH cells AS (
  UNPIVOT (SELECT COLUMNS(['holder_id', 'age', 'premium', 'start_date', 'auto_renew'])::VARCHAR
           FROM policies)
  ON COLUMNS(*) INTO NAME column_name VALUE word
)
SELECT column_name, word, count(*) AS count FROM cells GROUP BY ALL
