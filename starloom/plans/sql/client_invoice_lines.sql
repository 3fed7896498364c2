-- Billable hours per invoice line, each entry once, with the roles allocated there.
WITH e AS (SELECT DISTINCT entry_id, client, project, name, date, hours FROM time_entries
           WHERE billable = 'Yes' AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL),
a AS (SELECT client, project, name, list_sort(coalesce(list(DISTINCT role) FILTER (role IS NOT NULL), [])) AS roles
      FROM allocations GROUP BY 1, 2, 3)
SELECT e.client AS client_name, e.project AS project_name, e.name AS person_name,
       CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month, any_value(roles) AS roles,
       coalesce(sum(hours), 0) AS billable_hours, count(*) AS entries
FROM e JOIN a ON e.client = a.client AND e.project = a.project AND e.name = a.name GROUP BY 1, 2, 3, 4
