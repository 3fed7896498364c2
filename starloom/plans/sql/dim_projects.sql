-- Distinct project values of allocations with their SHA-256 hex-prefix keys.
SELECT substr(sha256(project), 1, 15) AS project_id, project AS project_name
FROM (SELECT DISTINCT project FROM allocations)
