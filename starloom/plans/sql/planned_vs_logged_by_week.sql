-- Planned (weekday-spread) against logged hours per person and ISO week.
WITH a AS (SELECT DISTINCT allocation_id, name, estimated_hours,
                  CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS s, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END AS t FROM allocations),
d AS (SELECT allocation_id, name, estimated_hours, CAST(g.d AS DATE) AS date
      FROM a, generate_series(a.s, a.t, INTERVAL 1 DAY) g(d)
      WHERE a.s IS NOT NULL AND a.t IS NOT NULL AND a.s <= a.t AND a.estimated_hours IS NOT NULL
        AND isodow(g.d) <= 5),
p AS (SELECT name, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start,
             sum(estimated_hours / n) AS planned_hours
      FROM (SELECT *, count(*) OVER (PARTITION BY allocation_id) AS n FROM d) GROUP BY 1, 2),
e AS (SELECT DISTINCT entry_id, name, hours, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM time_entries),
l AS (SELECT name, day - CAST(isodow(day) - 1 AS INTEGER) AS week_start, sum(hours) AS logged_hours
      FROM e WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(p.name, l.name) AS name, CAST(coalesce(p.week_start, l.week_start) AS DATE) AS week_start,
       coalesce(p.planned_hours, 0) AS planned_hours, coalesce(l.logged_hours, 0) AS logged_hours,
       coalesce(l.logged_hours, 0) - coalesce(p.planned_hours, 0) AS gap
FROM p FULL JOIN l ON p.name = l.name AND p.week_start = l.week_start
