-- How many rows meet, break or leave open each rule on the policies and claims.
WITH rules (table_name, rule_name) AS (
  VALUES ('policies', 'age_range'), ('policies', 'income_sign'), ('policies', 'date_order'),
         ('claims', 'amount_sign'), ('claims', 'paid_within_amount')
), outcomes (checked, met) AS (
  SELECT 'age_range', age BETWEEN 0 AND 120 FROM policies
  UNION ALL SELECT 'income_sign', annual_income >= 0 AND NOT isnan(annual_income) FROM policies
  UNION ALL SELECT 'date_order', cancel_date >= start_date FROM policies
  UNION ALL SELECT 'amount_sign', amount >= 0 FROM claims
  UNION ALL SELECT 'paid_within_amount', paid_amount <= amount::DOUBLE FROM claims
)
SELECT table_name, rule_name, count(checked) AS total_num,
       count(checked) - count(met) AS unknown_num, count(*) FILTER (met) AS pass_num,
       count(*) FILTER (NOT met) AS fail_num, avg(met::INTEGER) AS pass_rate
FROM rules LEFT JOIN outcomes ON checked = rule_name
GROUP BY ALL
