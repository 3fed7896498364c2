-- Distinct task values of time_entries with their SHA-256 hex-prefix keys.
SELECT substr(sha256(task), 1, 15) AS task_id, task AS task_name
FROM (SELECT DISTINCT task FROM time_entries)
