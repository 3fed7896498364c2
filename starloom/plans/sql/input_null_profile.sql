-- Rows, nulls, blanks and distinct values per column of both sources.
SELECT 'allocations' AS table_name, 'allocation_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE allocation_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT allocation_id) AS distinct_values FROM allocations
UNION ALL
SELECT 'allocations' AS table_name, 'client' AS column_name, count(*) AS rows, count(*) FILTER (WHERE client IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(client, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT client) AS distinct_values FROM allocations
UNION ALL
SELECT 'allocations' AS table_name, 'project' AS column_name, count(*) AS rows, count(*) FILTER (WHERE project IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(project, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT project) AS distinct_values FROM allocations
UNION ALL
SELECT 'allocations' AS table_name, 'role' AS column_name, count(*) AS rows, count(*) FILTER (WHERE role IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(role, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT role) AS distinct_values FROM allocations
UNION ALL
SELECT 'allocations' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(name, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT name) AS distinct_values FROM allocations
UNION ALL
SELECT 'allocations' AS table_name, 'task' AS column_name, count(*) AS rows, count(*) FILTER (WHERE task IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(task, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT task) AS distinct_values FROM allocations
UNION ALL
SELECT 'allocations' AS table_name, 'start_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_date IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(start_date, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT start_date) AS distinct_values FROM allocations
UNION ALL
SELECT 'allocations' AS table_name, 'end_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_date IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(end_date, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT end_date) AS distinct_values FROM allocations
UNION ALL
SELECT 'allocations' AS table_name, 'estimated_hours' AS column_name, count(*) AS rows, count(*) FILTER (WHERE estimated_hours IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT estimated_hours) AS distinct_values FROM allocations
UNION ALL
SELECT 'time_entries' AS table_name, 'entry_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE entry_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT entry_id) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'client' AS column_name, count(*) AS rows, count(*) FILTER (WHERE client IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(client, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT client) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'project' AS column_name, count(*) AS rows, count(*) FILTER (WHERE project IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(project, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT project) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(name, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT name) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'task' AS column_name, count(*) AS rows, count(*) FILTER (WHERE task IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(task, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT task) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(date, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT date) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'hours' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hours IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT hours) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'note' AS column_name, count(*) AS rows, count(*) FILTER (WHERE note IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(note, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT note) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'billable' AS column_name, count(*) AS rows, count(*) FILTER (WHERE billable IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(billable, '[ \t\r\n]*')) AS BIGINT) AS blanks, count(DISTINCT billable) AS distinct_values FROM time_entries
UNION ALL
SELECT 'time_entries' AS table_name, 'logged_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE logged_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT logged_at) AS distinct_values FROM time_entries
