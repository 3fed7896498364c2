-- First failing load rule of each entry, null when clean.
WITH e AS (SELECT DISTINCT * FROM time_entries),
k AS (SELECT DISTINCT client, project, name FROM allocations)
SELECT e.entry_id,
       CASE WHEN e.client IS NULL OR e.project IS NULL OR e.task IS NULL OR e.date IS NULL OR e.hours IS NULL THEN 'missing_field'
            WHEN NOT regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(e.date AS DATE) IS NULL THEN 'bad_date'
            WHEN e.hours < 0 OR e.hours > 24 THEN 'bad_hours'
            WHEN e.billable IS NULL OR e.billable NOT IN ('Yes', 'No') THEN 'bad_billable'
            WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.client = e.client AND k.project = e.project AND k.name = e.name)
              THEN 'no_allocation'
       END AS reason
FROM e
