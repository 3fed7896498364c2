-- Billable hours per client and quarter, client subtotals and a grand total.
WITH e AS (SELECT client, CAST(year(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END) AS INT) AS year, CAST(quarter(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END) AS INT) AS quarter, hours
           FROM (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries) WHERE billable = 'Yes' AND client IS NOT NULL AND CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END IS NOT NULL)
SELECT CASE grouping(client, year, quarter) WHEN 0 THEN 'quarter' WHEN 3 THEN 'client' ELSE 'total' END AS level,
       client, year, quarter, coalesce(sum(hours), 0) AS hours, count(*) AS entries
FROM e GROUP BY GROUPING SETS ((client, year, quarter), (client), ())
