-- Project names used by more than one client.
SELECT project, count(*) AS clients, list_sort(list(client)) AS client_names
FROM (SELECT DISTINCT project, client FROM allocations WHERE client IS NOT NULL AND project IS NOT NULL)
GROUP BY project HAVING count(*) >= 2
