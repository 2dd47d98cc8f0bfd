-- One row per word of each claim's narrative.
SELECT claim_id,
       unnest(regexp_split_to_array(regexp_replace(narrative, '[,; \t\n]+$', ''), '[,; \t\n]+'))
         AS line_to_word
FROM claims
WHERE NOT regexp_full_match(narrative, '[,; \t\n]+')
