-- Join keys held by several allocations and how far the fact repeats their hours.
WITH a AS (SELECT client, project, name, count(DISTINCT allocation_id) AS allocations, count(*) AS arows
           FROM allocations WHERE client IS NOT NULL AND project IS NOT NULL AND name IS NOT NULL
           GROUP BY 1, 2, 3 HAVING count(DISTINCT allocation_id) >= 2),
r AS (SELECT client, project, name, count(*) AS erows, sum(hours) AS rhours FROM time_entries GROUP BY 1, 2, 3),
u AS (SELECT client, project, name, count(*) AS entries, sum(hours) AS uhours
      FROM (SELECT DISTINCT entry_id, client, project, name, hours FROM time_entries) GROUP BY 1, 2, 3)
SELECT a.client, a.project, a.name, a.allocations, coalesce(u.entries, 0) AS entries,
       a.arows * greatest(coalesce(r.erows, 0), 1) AS fact_rows, coalesce(u.uhours, 0) AS logged_hours,
       coalesce(a.arows * r.rhours, 0) AS fact_hours
FROM a
LEFT JOIN r ON a.client = r.client AND a.project = r.project AND a.name = r.name
LEFT JOIN u ON a.client = u.client AND a.project = u.project AND a.name = u.name
