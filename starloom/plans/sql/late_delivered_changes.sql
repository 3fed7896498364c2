-- Changes delivered after a newer change of the same entry.
WITH c AS (SELECT DISTINCT change_id, entry_id, changed_at, op FROM entry_updates)
SELECT x.change_id, x.entry_id, x.changed_at, x.op, count(*) AS newer_changes
FROM c x JOIN c y ON x.entry_id = y.entry_id AND y.change_id < x.change_id AND y.changed_at > x.changed_at
GROUP BY 1, 2, 3, 4
