-- Key of every distinct note text.
SELECT note, substr(sha256(note), 1, 15) AS note_key
FROM (SELECT DISTINCT note FROM time_entries WHERE note IS NOT NULL)
