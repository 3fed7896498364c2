-- Weekly billable hours per person against a 40-hour week.
WITH e AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries)),
g AS (SELECT name, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week_start,
             coalesce(sum(hours), 0) AS total_hours,
             coalesce(sum(CASE WHEN billable = 'Yes' THEN hours END), 0) AS billable_hours
      FROM e WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT *, billable_hours / 40 AS utilization FROM g
