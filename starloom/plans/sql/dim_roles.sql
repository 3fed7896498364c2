-- Distinct role values of allocations with their SHA-256 hex-prefix keys.
SELECT substr(sha256(role), 1, 15) AS role_id, role AS role_name
FROM (SELECT DISTINCT role FROM allocations)
