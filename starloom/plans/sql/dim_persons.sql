-- Distinct name values of allocations with their SHA-256 hex-prefix keys.
SELECT substr(sha256(name), 1, 15) AS person_id, name AS person_name
FROM (SELECT DISTINCT name FROM allocations)
