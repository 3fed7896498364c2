-- Each billable text, its boolean reading and its frequency.
SELECT billable AS billable_text,
       CASE WHEN billable = 'Yes' THEN true WHEN billable = 'No' THEN false END AS billable,
       count(*) AS rows
FROM time_entries GROUP BY billable
