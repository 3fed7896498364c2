-- Each time entry once.
SELECT DISTINCT * FROM time_entries
