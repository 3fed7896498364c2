-- People who logged time for more than one client.
WITH e AS (SELECT DISTINCT entry_id, client, project, name, task, date, hours, note, billable FROM time_entries)
SELECT name, count(DISTINCT client) AS clients, list_sort(list(DISTINCT client)) AS client_names,
       coalesce(sum(hours), 0) AS hours
FROM e WHERE client IS NOT NULL GROUP BY name HAVING count(DISTINCT client) >= 2
