-- The partner system's policies without a premium.
SELECT policy_id, version_no, branch_code, pt
FROM policies
WHERE premium IS NULL AND source_system = 'partner'
