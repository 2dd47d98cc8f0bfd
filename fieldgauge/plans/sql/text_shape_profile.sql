-- The formats of phone numbers, dates and bill numbers.
WITH cells (table_name, column_name, value) AS (
  SELECT 'policies', 'phone', phone FROM policies
  UNION ALL SELECT 'claims', 'reported_on', reported_on FROM claims
  UNION ALL SELECT 'claims', 'bill_no', bill_no FROM claims
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
       count(*) AS count, min(value) AS example
FROM cells
WHERE value IS NOT NULL
GROUP BY ALL
