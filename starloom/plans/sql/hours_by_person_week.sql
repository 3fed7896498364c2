-- Hours, entries and active days per person and ISO week (Monday start).
WITH e AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries))
SELECT name, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week_start,
       coalesce(sum(hours), 0) AS hours, count(*) AS entries, count(DISTINCT day) AS days
FROM e WHERE day IS NOT NULL GROUP BY 1, 2
