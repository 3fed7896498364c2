-- Each valid allocation's estimate spread evenly over its weekdays.
WITH a AS (SELECT DISTINCT allocation_id, name, estimated_hours,
                  CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS s, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END AS t FROM allocations),
d AS (SELECT allocation_id, name, estimated_hours, CAST(g.d AS DATE) AS date
      FROM a, generate_series(a.s, a.t, INTERVAL 1 DAY) g(d)
      WHERE a.s IS NOT NULL AND a.t IS NOT NULL AND a.s <= a.t AND a.estimated_hours IS NOT NULL
        AND isodow(g.d) <= 5)
SELECT allocation_id, date, name,
       estimated_hours / count(*) OVER (PARTITION BY allocation_id) AS planned_hours
FROM d
