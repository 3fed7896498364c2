-- Each entry's person id from the person dimension of allocation names.
WITH d AS (SELECT DISTINCT name, substr(sha256(name), 1, 15) AS person_id FROM allocations WHERE name IS NOT NULL)
SELECT e.entry_id, d.person_id
FROM (SELECT DISTINCT entry_id, name FROM time_entries) e LEFT JOIN d ON e.name = d.name
