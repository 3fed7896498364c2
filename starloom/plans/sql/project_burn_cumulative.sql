-- Daily and cumulative hours per client project against the summed estimate.
WITH e AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries)),
d AS (SELECT client, project, day AS date, coalesce(sum(hours), 0) AS day_hours
      FROM e WHERE day IS NOT NULL AND client IS NOT NULL AND project IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT client, project, sum(estimated_hours) AS planned_hours
      FROM (SELECT DISTINCT allocation_id, client, project, estimated_hours FROM allocations) GROUP BY 1, 2),
c AS (SELECT *, sum(day_hours) OVER (PARTITION BY client, project ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_hours FROM d)
SELECT c.client, c.project, c.date, c.day_hours, c.cumulative_hours, p.planned_hours,
       CASE WHEN p.planned_hours <> 0 THEN c.cumulative_hours / p.planned_hours END AS burn
FROM c LEFT JOIN p ON c.client = p.client AND c.project = p.project
