-- Raw many-to-many pairs of allocations and time entries on exact client, project, name.
SELECT a.allocation_id, t.entry_id, a.task AS assigned_task, t.task AS task_action
FROM allocations a
LEFT JOIN time_entries t
  ON a.client = t.client AND a.project = t.project AND a.name = t.name
