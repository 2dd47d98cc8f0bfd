-- Each policy's newest name, phone and email that is neither null, blank nor a placeholder.
WITH cleaned AS (
  SELECT policy_id, version_no, loaded_at,
         if(translate(trim(COLUMNS(['holder_name', 'phone', 'email']), ' '), 'AEKLNOUW', 'aeklnouw')
              IN ('', 'null', 'none', 'n/a', 'unknown', '-', '\n'),
            NULL, COLUMNS(['holder_name', 'phone', 'email']))
  FROM policies
)
SELECT policy_id,
       first(holder_name ORDER BY version_no DESC NULLS LAST, loaded_at DESC, holder_name DESC)
         FILTER (holder_name IS NOT NULL) AS holder_name,
       first(phone ORDER BY version_no DESC NULLS LAST, loaded_at DESC, phone DESC)
         FILTER (phone IS NOT NULL) AS phone,
       first(email ORDER BY version_no DESC NULLS LAST, loaded_at DESC, email DESC)
         FILTER (email IS NOT NULL) AS email
FROM cleaned
GROUP BY policy_id
