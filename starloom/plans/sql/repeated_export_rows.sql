-- Ids occurring in more than one row of the three id-keyed tables.
SELECT 'allocations' AS table_name, allocation_id AS id, count(*) AS copies FROM allocations GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'time_entries', entry_id, count(*) FROM time_entries GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'entry_updates', change_id, count(*) FROM entry_updates GROUP BY 2 HAVING count(*) >= 2
