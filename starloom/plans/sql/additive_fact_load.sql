-- Each entry once, under the allocation of its client, project and person that is closest in time.
WITH e AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day
           FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, billable FROM time_entries)),
a AS (SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS s,
             CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END AS f
      FROM (SELECT DISTINCT * FROM allocations)),
c AS (SELECT e.*, a.allocation_id, a.role,
             CASE WHEN s <= f AND day IS NOT NULL THEN greatest(s - day, day - f, 0) END AS days_outside
      FROM e LEFT JOIN a ON e.client = a.client AND e.project = a.project AND e.name = a.name),
r AS (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY days_outside NULLS LAST, allocation_id) AS place FROM c)
SELECT entry_id, allocation_id, substr(sha256(client), 1, 15) AS client_id, substr(sha256(project), 1, 15) AS project_id,
       substr(sha256(role), 1, 15) AS role_id, substr(sha256(name), 1, 15) AS person_id, substr(sha256(task), 1, 15) AS task_id,
       day AS date, CASE billable WHEN 'Yes' THEN true WHEN 'No' THEN false END AS billable, hours AS hours_logged, days_outside
FROM r WHERE place = 1
