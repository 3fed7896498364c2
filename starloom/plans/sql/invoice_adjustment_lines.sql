-- Two full builds of the invoice lines, before and after the change feed, and where they differ.
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) AS place
                          FROM entry_updates) WHERE place = 1),
b AS (SELECT DISTINCT entry_id, client, project, name, date, hours, billable FROM time_entries),
n AS (SELECT * FROM b WHERE entry_id NOT IN (SELECT entry_id FROM w)
      UNION ALL SELECT entry_id, client, project, name, date, hours, billable FROM w WHERE op = 'upsert'),
u AS (SELECT 1 AS run, * FROM b UNION ALL SELECT 2, * FROM n),
k AS (SELECT DISTINCT client, project, name FROM allocations),
l AS (SELECT u.client, u.project, u.name, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month,
             coalesce(sum(hours) FILTER (run = 1), 0) AS hours_before, coalesce(sum(hours) FILTER (run = 2), 0) AS hours_after
      FROM u JOIN k ON u.client = k.client AND u.project = k.project AND u.name = k.name
      WHERE billable = 'Yes' AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
      GROUP BY 1, 2, 3, 4)
SELECT client AS client_name, project AS project_name, name AS person_name, month, hours_before, hours_after,
       hours_after - hours_before AS adjustment
FROM l WHERE abs(hours_after - hours_before) > 0.001
