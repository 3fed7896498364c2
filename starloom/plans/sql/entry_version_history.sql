-- Every version of every entry: the snapshot row first, then changes by time and id.
WITH v AS (
  SELECT entry_id, client, project, name, task, date, hours, note, billable,
         logged_at AS valid_from, 0 AS k, CAST(NULL AS BIGINT) AS cid, false AS is_deleted
  FROM (SELECT DISTINCT * FROM time_entries)
  UNION ALL
  SELECT entry_id,
         CASE WHEN op <> 'delete' THEN client END, CASE WHEN op <> 'delete' THEN project END,
         CASE WHEN op <> 'delete' THEN name END, CASE WHEN op <> 'delete' THEN task END,
         CASE WHEN op <> 'delete' THEN date END, CASE WHEN op <> 'delete' THEN hours END,
         CASE WHEN op <> 'delete' THEN note END, CASE WHEN op <> 'delete' THEN billable END,
         changed_at, 1, change_id, op = 'delete'
  FROM (SELECT DISTINCT * FROM entry_updates))
SELECT entry_id, client, project, name, task, date, hours, note, billable,
       CAST(row_number() OVER w AS INT) AS version, valid_from, lead(valid_from) OVER w AS valid_to, is_deleted
FROM v WINDOW w AS (PARTITION BY entry_id ORDER BY k, valid_from, cid)
