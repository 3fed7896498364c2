-- Person dimension over names of allocations, entries and upserts.
WITH n AS (SELECT name FROM allocations UNION SELECT name FROM time_entries
           UNION SELECT name FROM entry_updates WHERE op = 'upsert')
SELECT substr(sha256(name), 1, 15) AS person_id, name AS person_name,
       name IN (SELECT name FROM allocations WHERE name IS NOT NULL) AS in_allocations
FROM n WHERE name IS NOT NULL
