-- Person-days with more than twelve logged hours.
WITH e AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries)),
g AS (SELECT name, day AS date, coalesce(sum(hours), 0) AS hours, count(*) AS entries
      FROM e WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g WHERE hours > 12
