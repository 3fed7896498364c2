-- Fact ids shared by several fact rows.
WITH f AS (
  SELECT substr(sha256(substr(sha256(a.client), 1, 15) || substr(sha256(a.project), 1, 15)
                       || substr(sha256(t.task), 1, 15) || substr(sha256(a.role), 1, 15)
                       || substr(sha256(a.name), 1, 15) || strftime(CASE WHEN regexp_full_match(t.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t.date AS DATE) END, '%Y-%m-%d')), 1, 15) AS id,
         t.hours
  FROM allocations a LEFT JOIN time_entries t ON a.client = t.client AND a.project = t.project AND a.name = t.name)
SELECT id AS work_tracking_id, count(*) AS fact_rows, sum(hours) AS hours
FROM f WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
