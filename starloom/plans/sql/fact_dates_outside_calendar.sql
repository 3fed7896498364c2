-- Entry date texts of matched pairs that are invalid or outside 2020-2030.
WITH p AS (SELECT t.date AS date_text, CASE WHEN regexp_full_match(t.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t.date AS DATE) END AS d
           FROM allocations a JOIN time_entries t
             ON a.client = t.client AND a.project = t.project AND a.name = t.name)
SELECT date_text, CASE WHEN d IS NULL THEN 'invalid' ELSE 'outside_calendar' END AS problem, count(*) AS fact_rows
FROM p WHERE d IS NULL OR d < DATE '2020-01-01' OR d > DATE '2030-12-31'
GROUP BY 1, 2
