-- Per person and day: allocations active by their dates (hours planned on weekdays only),
-- planned and logged hours, with idle, double-booked and unplanned flags.
WITH a AS (SELECT DISTINCT allocation_id, name, estimated_hours,
                  CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS s,
                  CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END AS t
           FROM allocations),
d AS (SELECT allocation_id, name, estimated_hours, CAST(g.d AS DATE) AS date
      FROM a, generate_series(a.s, a.t, INTERVAL 1 DAY) g(d)
      WHERE a.s IS NOT NULL AND a.t IS NOT NULL AND a.s <= a.t AND a.estimated_hours IS NOT NULL
        AND isodow(g.d) <= 5),
h AS (SELECT name, date, sum(estimated_hours / n) AS planned_hours
      FROM (SELECT *, count(*) OVER (PARTITION BY allocation_id) AS n FROM d) GROUP BY 1, 2),
o AS (SELECT name, CAST(g.d AS DATE) AS date, count(*) AS allocations
      FROM (SELECT DISTINCT allocation_id, name, s, t FROM a WHERE s <= t) x, generate_series(x.s, x.t, INTERVAL 1 DAY) g(d)
      GROUP BY 1, 2),
p AS (SELECT o.name, o.date, o.allocations, h.planned_hours
      FROM o LEFT JOIN h ON o.name = h.name AND o.date = h.date),
e AS (SELECT DISTINCT entry_id, name, hours,
             CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day
      FROM time_entries),
l AS (SELECT name, day AS date, coalesce(sum(hours), 0) AS logged_hours, count(*) AS entries
      FROM e WHERE day IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(p.name, l.name) AS name, coalesce(p.date, l.date) AS date,
             coalesce(p.allocations, 0) AS allocations, p.planned_hours IS NOT NULL AS planned, coalesce(p.planned_hours, 0) AS planned_hours,
             coalesce(l.logged_hours, 0) AS logged_hours, coalesce(l.entries, 0) AS entries
      FROM p FULL JOIN l ON p.name = l.name AND p.date = l.date)
SELECT name, date, CAST(allocations AS BIGINT) AS allocations, planned_hours, logged_hours,
       CAST(entries AS BIGINT) AS entries, planned AND entries = 0 AS idle,
       allocations >= 2 AS double_booked, allocations = 0 AND entries > 0 AS unplanned
FROM j
