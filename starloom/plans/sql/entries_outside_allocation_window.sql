-- Matched entries dated outside every matching allocation window; distance to the nearest.
WITH e AS (SELECT DISTINCT entry_id, client, project, name, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date FROM time_entries),
w AS (SELECT client, project, name, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS s, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END AS t FROM allocations),
v AS (SELECT * FROM w WHERE s IS NOT NULL AND t IS NOT NULL AND s <= t),
p AS (SELECT e.entry_id, e.date,
             min(CASE WHEN e.date < v.s THEN date_diff('day', e.date, v.s)
                      WHEN e.date > v.t THEN date_diff('day', v.t, e.date) ELSE 0 END) AS d
      FROM e JOIN v ON e.client = v.client AND e.project = v.project AND e.name = v.name
      WHERE e.date IS NOT NULL GROUP BY 1, 2)
SELECT entry_id, date, CAST(d AS INT) AS days_outside FROM p WHERE d > 0
