-- Planned and logged hours per client, project and person, each summed before the join.
WITH p AS (SELECT client, project, name, count(*) AS allocations, sum(estimated_hours) AS planned_hours
           FROM (SELECT DISTINCT allocation_id, client, project, name, estimated_hours FROM allocations)
           WHERE client IS NOT NULL AND project IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT client, project, name, sum(hours) AS logged_hours, count(*) AS entries
      FROM (SELECT DISTINCT entry_id, client, project, name, hours FROM time_entries) GROUP BY 1, 2, 3)
SELECT p.client, p.project, p.name, p.allocations, p.planned_hours,
       coalesce(l.logged_hours, 0) AS logged_hours, coalesce(l.entries, 0) AS entries,
       CASE WHEN p.planned_hours <> 0 THEN coalesce(l.logged_hours, 0) / p.planned_hours END AS ratio
FROM p LEFT JOIN l ON p.client = l.client AND p.project = l.project AND p.name = l.name
