-- Three tasks with most hours per client project, ties sharing a rank.
WITH e AS (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries),
t AS (SELECT client, project, task, sum(hours) AS hours FROM e
      WHERE client IS NOT NULL AND project IS NOT NULL AND task IS NOT NULL AND hours IS NOT NULL
      GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY client, project ORDER BY hours DESC) AS INT) AS rank FROM t)
SELECT * FROM r WHERE rank <= 3
