-- Fill counts of the paths inside the policies' nested columns.
WITH counts (path, total_num, unempty_num) AS (
  SELECT 'address', count(*), count(address) FROM policies
  UNION ALL SELECT 'address.province', count(address), count(address.province) FROM policies
  UNION ALL SELECT 'address.city', count(address), count(address.city) FROM policies
  UNION ALL SELECT 'address.street', count(address), count(address.street) FROM policies
  UNION ALL SELECT 'address.postcode', count(address), count(address.postcode) FROM policies
  UNION ALL SELECT 'riders', count(*), count(riders) FROM policies
  UNION ALL SELECT 'riders[]', count(*), count(rider)
            FROM (SELECT unnest(riders) AS rider FROM policies)
)
SELECT *, if(total_num = 0, 1, unempty_num / total_num) AS fill_rate FROM counts
