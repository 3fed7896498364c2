-- Saturday and Sunday time per person.
WITH e AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries))
SELECT name, count(*) AS weekend_entries, coalesce(sum(hours), 0) AS weekend_hours,
       count(DISTINCT day) AS weekend_days
FROM e WHERE day IS NOT NULL AND isodow(day) >= 6 GROUP BY 1
