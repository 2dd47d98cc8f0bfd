-- Completeness of the personal data on each holder's policies.
SELECT holder_id, count(*) AS total_num, count(DISTINCT policy_id) AS policy_num,
       (count(address) + count(age) + count(annual_income) + count(email)
        + count(holder_name) + count(occupation) + count(phone)) / (7 * count(*)) AS fill_rate,
       concat_ws(',',
                 if(count(address) = 0, 'address', NULL),
                 if(count(age) = 0, 'age', NULL),
                 if(count(annual_income) = 0, 'annual_income', NULL),
                 if(count(email) = 0, 'email', NULL),
                 if(count(holder_name) = 0, 'holder_name', NULL),
                 if(count(occupation) = 0, 'occupation', NULL),
                 if(count(phone) = 0, 'phone', NULL)) AS never_filled
FROM policies
GROUP BY holder_id
