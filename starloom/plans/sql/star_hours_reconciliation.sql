-- The gap between the tracker's hours and the fact's, per client.
WITH k AS (SELECT client, project, name, count(*) AS m FROM allocations GROUP BY 1, 2, 3),
t AS (SELECT e.client, coalesce(hours, 0) AS h, coalesce(m, 0) AS m, row_number() OVER (PARTITION BY entry_id) AS copy
      FROM time_entries e LEFT JOIN k ON e.client = k.client AND e.project = k.project AND e.name = k.name)
SELECT client, coalesce(sum(h) FILTER (copy = 1), 0) AS tracker_hours, coalesce(sum(h) FILTER (copy > 1), 0) AS repeated_hours,
       coalesce(sum(h) FILTER (m = 0), 0) AS unallocated_hours, coalesce(sum(h * (m - 1)) FILTER (m > 1), 0) AS fanout_hours,
       sum(h * m) AS fact_hours
FROM t GROUP BY 1
