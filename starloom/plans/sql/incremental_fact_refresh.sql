-- Fact over the entries after the change feed is applied.
WITH s AS (SELECT DISTINCT * FROM time_entries ),
c AS (SELECT DISTINCT * FROM entry_updates ),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c) WHERE rn = 1),
m AS (
  SELECT coalesce(s.entry_id, w.entry_id) AS entry_id,
         CASE WHEN w.op IS NOT NULL THEN w.client ELSE s.client END AS client,
         CASE WHEN w.op IS NOT NULL THEN w.project ELSE s.project END AS project,
         CASE WHEN w.op IS NOT NULL THEN w.name ELSE s.name END AS name,
         CASE WHEN w.op IS NOT NULL THEN w.task ELSE s.task END AS task,
         CASE WHEN w.op IS NOT NULL THEN w.date ELSE s.date END AS date,
         CASE WHEN w.op IS NOT NULL THEN w.hours ELSE s.hours END AS hours,
         CASE WHEN w.op IS NOT NULL THEN w.note ELSE s.note END AS note,
         CASE WHEN w.op IS NOT NULL THEN w.billable ELSE s.billable END AS billable,
         s.logged_at, w.changed_at AS last_changed_at
  FROM s FULL JOIN w ON s.entry_id = w.entry_id
  WHERE coalesce(w.op, '') <> 'delete'),
pairs AS (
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
  LEFT JOIN m t
    ON a.client = t.client AND a.project = t.project AND a.name = t.name)
SELECT substr(sha256(client_id || project_id || task_id || role_id || person_id
                     || strftime(date, '%Y-%m-%d')), 1, 15) AS work_tracking_id,
       client_id, project_id, role_id, person_id, task_id, date, billable,
       hours_logged, estimated_hours, task_note, start_date, end_date
FROM pairs
