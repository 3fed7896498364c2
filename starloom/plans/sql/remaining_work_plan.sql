-- Planned hours left per person and week from 2024-07-01 on, after what was logged by then.
WITH s AS (SELECT DISTINCT * FROM time_entries WHERE logged_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
c AS (SELECT DISTINCT * FROM entry_updates WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1),
e AS (SELECT entry_id, client, project, name, date, hours FROM s WHERE entry_id NOT IN (SELECT entry_id FROM w)
      UNION ALL SELECT entry_id, client, project, name, date, hours FROM w WHERE op <> 'delete'),
ed AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day FROM e),
a AS (SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS s,
             CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END AS f
      FROM (SELECT DISTINCT * FROM allocations)),
p AS (SELECT ed.entry_id, ed.hours, a.allocation_id
      FROM ed JOIN a ON ed.client = a.client AND ed.project = a.project AND ed.name = a.name
      QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY
          CASE WHEN s <= f AND day IS NOT NULL THEN greatest(s - day, day - f, 0) END NULLS LAST, allocation_id) = 1),
l AS (SELECT allocation_id, coalesce(sum(hours), 0) AS logged FROM p GROUP BY 1),
d AS (SELECT allocation_id, name, estimated_hours, CAST(g.d AS DATE) AS day, count(*) OVER (PARTITION BY allocation_id) AS days
      FROM a, generate_series(greatest(a.s, DATE '2024-07-01'), a.f, INTERVAL 1 DAY) g(d)
      WHERE a.s <= a.f AND a.estimated_hours IS NOT NULL AND isodow(g.d) <= 5),
o AS (SELECT d.*, CASE WHEN estimated_hours - coalesce(logged, 0) < 0.001 THEN 0 ELSE estimated_hours - coalesce(logged, 0) END AS open_hours
      FROM d LEFT JOIN l USING (allocation_id))
SELECT name, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(open_hours / days) AS remaining_hours,
       count(DISTINCT allocation_id) AS allocations
FROM o GROUP BY 1, 2
