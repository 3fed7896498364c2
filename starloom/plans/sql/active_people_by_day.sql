-- Distinct people, entries and hours per day.
WITH e AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries))
SELECT day AS date, count(DISTINCT name) AS people, count(*) AS entries, coalesce(sum(hours), 0) AS hours
FROM e WHERE day IS NOT NULL GROUP BY 1
