-- Entries recorded more than seven days after the day worked.
WITH e AS (SELECT DISTINCT entry_id, date, logged_at FROM time_entries),
d AS (SELECT entry_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day, logged_at FROM e)
SELECT entry_id, day AS date, logged_at,
       CAST(date_diff('day', day, CAST(timezone('UTC', logged_at) AS DATE)) AS INT) AS lag_days
FROM d WHERE day IS NOT NULL AND date_diff('day', day, CAST(timezone('UTC', logged_at) AS DATE)) > 7
