-- Hours and billable hours per client and month, one row per entry with a valid date.
WITH e AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries))
SELECT client, CAST(date_trunc('month', day) AS DATE) AS month,
       coalesce(sum(hours), 0) AS hours,
       coalesce(sum(CASE WHEN billable = 'Yes' THEN hours END), 0) AS billable_hours,
       count(*) AS entries
FROM e WHERE day IS NOT NULL GROUP BY 1, 2
