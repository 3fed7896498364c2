-- Time entries with no allocation of equal client, project and name.
SELECT DISTINCT t.entry_id, t.client, t.project, t.name, t.task, t.date, t.hours
FROM time_entries t
WHERE NOT EXISTS (SELECT 1 FROM allocations a
                  WHERE t.client = a.client AND t.project = a.project AND t.name = a.name)
