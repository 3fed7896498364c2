-- Fact hours per role name, year and month of the entry date.
WITH f AS (
  SELECT a.role,
         CASE WHEN regexp_full_match(t.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t.date AS DATE) END AS date,
         t.hours, t.billable
  FROM allocations a
  LEFT JOIN time_entries t ON a.client = t.client AND a.project = t.project AND a.name = t.name)
SELECT role AS role_name, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       count(*) AS fact_rows, coalesce(sum(hours), 0) AS hours,
       coalesce(sum(CASE WHEN billable = 'Yes' THEN hours END), 0) AS billable_hours
FROM f
WHERE role IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3
