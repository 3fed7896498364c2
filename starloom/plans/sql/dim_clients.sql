-- Distinct client values of allocations with their SHA-256 hex-prefix keys.
SELECT substr(sha256(client), 1, 15) AS client_id, client AS client_name
FROM (SELECT DISTINCT client FROM allocations)
