-- Entries and hours per client project as known at 2024-07-01 00:00 UTC.
WITH s AS (SELECT DISTINCT * FROM time_entries WHERE logged_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
c AS (SELECT DISTINCT * FROM entry_updates WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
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
  WHERE coalesce(w.op, '') <> 'delete')
SELECT client, project, count(*) AS entries, coalesce(sum(hours), 0) AS hours FROM m WHERE client IS NOT NULL AND project IS NOT NULL GROUP BY 1, 2
