-- Billable, non-billable and unclassified hours per client project.
WITH e AS (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries), g AS (
  SELECT client, project,
         coalesce(sum(CASE WHEN billable = 'Yes' THEN hours END), 0) AS billable_hours,
         coalesce(sum(CASE WHEN billable = 'No' THEN hours END), 0) AS non_billable_hours,
         coalesce(sum(CASE WHEN billable IS NULL OR billable NOT IN ('Yes', 'No') THEN hours END), 0) AS unknown_hours
  FROM e WHERE client IS NOT NULL AND project IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN billable_hours + non_billable_hours <> 0
               THEN billable_hours / (billable_hours + non_billable_hours) END AS share
FROM g
