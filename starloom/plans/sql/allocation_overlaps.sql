-- Pairs of one person's allocations with overlapping planned ranges.
WITH a AS (SELECT DISTINCT allocation_id, client, project, name,
                  CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS s, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END AS t FROM allocations),
v AS (SELECT * FROM a WHERE s IS NOT NULL AND t IS NOT NULL AND s <= t)
SELECT x.allocation_id AS allocation_id_a, y.allocation_id AS allocation_id_b, x.name,
       CAST(date_diff('day', greatest(x.s, y.s), least(x.t, y.t)) + 1 AS INT) AS overlap_days,
       coalesce(x.client = y.client AND x.project = y.project, false) AS same_project
FROM v x JOIN v y ON x.name = y.name AND x.allocation_id < y.allocation_id AND x.s <= y.t AND y.s <= x.t
