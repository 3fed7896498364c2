-- Allocations with no time entry of equal client, project and name.
SELECT DISTINCT a.allocation_id, a.client, a.project, a.name, a.role, a.task, a.start_date, a.end_date
FROM allocations a
WHERE NOT EXISTS (SELECT 1 FROM time_entries t
                  WHERE t.client = a.client AND t.project = a.project AND t.name = a.name)
