-- Fact hours per weekday of the default calendar (dates outside 2020-2030 drop out).
WITH f AS (
  SELECT CASE WHEN regexp_full_match(t.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t.date AS DATE) END AS date,
         t.hours
  FROM allocations a
  LEFT JOIN time_entries t ON a.client = t.client AND a.project = t.project AND a.name = t.name)
SELECT dayname(date) AS day_of_week, CAST(isodow(date) AS BIGINT) AS day_of_week_number,
       count(*) AS fact_rows, coalesce(sum(hours), 0) AS hours
FROM f
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
