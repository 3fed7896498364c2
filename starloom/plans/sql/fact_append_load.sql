-- The stored fact after one earlier run and one append: every fact row twice.
WITH f AS (
WITH pairs AS (
  SELECT substr(sha256(a.client), 1, 15) AS client_id,
         substr(sha256(a.project), 1, 15) AS project_id,
         substr(sha256(a.role), 1, 15) AS role_id,
         substr(sha256(a.name), 1, 15) AS person_id,
         substr(sha256(t.task), 1, 15) AS task_id,
         CASE WHEN regexp_full_match(t.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t.date AS DATE) END AS date,
         CASE WHEN t.billable = 'Yes' THEN true WHEN t.billable = 'No' THEN false END AS billable,
         CAST(t.hours AS DOUBLE) AS hours_logged,
         CAST(a.estimated_hours AS DOUBLE) AS estimated_hours,
         t.note AS task_note,
         CASE WHEN regexp_full_match(a.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(a.start_date AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(a.end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(a.end_date AS DATE) END AS end_date
  FROM allocations a
  LEFT JOIN time_entries t
    ON a.client = t.client AND a.project = t.project AND a.name = t.name)
SELECT substr(sha256(client_id || project_id || task_id || role_id || person_id
                     || strftime(date, '%Y-%m-%d')), 1, 15) AS work_tracking_id,
       client_id, project_id, role_id, person_id, task_id, date, billable,
       hours_logged, estimated_hours, task_note, start_date, end_date
FROM pairs)
SELECT * FROM f
UNION ALL
SELECT * FROM f
