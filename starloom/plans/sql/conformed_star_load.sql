-- Members of each dimension with spelling variants united, and their rows and hours in the fact.
WITH a AS (SELECT DISTINCT * FROM allocations),
e AS (SELECT DISTINCT entry_id, client, project, name, task, hours FROM time_entries),
raw AS (SELECT 'dim_clients' AS dimension, client AS raw FROM a UNION ALL SELECT 'dim_projects', project FROM a
        UNION ALL SELECT 'dim_roles', role FROM a UNION ALL SELECT 'dim_persons', name FROM a
        UNION ALL SELECT 'dim_tasks', task FROM e),
texts AS (SELECT DISTINCT raw FROM (SELECT raw FROM raw UNION ALL SELECT client FROM e UNION ALL SELECT project FROM e
                                    UNION ALL SELECT name FROM e) WHERE raw IS NOT NULL),
f AS (SELECT raw, trim(regexp_replace(lower(nfc_normalize(raw)), '[\s\p{Z}\x{85}\x{1c}-\x{1f}\x0b]+', ' ', 'g')) AS form FROM texts),
c AS (SELECT dimension, form, raw, count(*) AS n FROM raw JOIN f USING (raw) GROUP BY 1, 2, 3),
m AS (SELECT dimension, form, first(raw ORDER BY n DESC, raw) AS member_name, count(*) AS spellings FROM c GROUP BY 1, 2),
fa AS (SELECT fc.form AS client, fp.form AS project, fn.form AS name, fr.form AS role
       FROM a JOIN f fc ON a.client = fc.raw JOIN f fp ON a.project = fp.raw JOIN f fn ON a.name = fn.raw LEFT JOIN f fr ON a.role = fr.raw),
fe AS (SELECT fc.form AS client, fp.form AS project, fn.form AS name, ft.form AS task, hours
       FROM e JOIN f fc ON e.client = fc.raw JOIN f fp ON e.project = fp.raw JOIN f fn ON e.name = fn.raw LEFT JOIN f ft ON e.task = ft.raw),
p AS (SELECT client, project, name, role, task, hours FROM fa JOIN fe USING (client, project, name)),
u AS (SELECT 'dim_clients' AS dimension, client AS form, hours FROM p UNION ALL SELECT 'dim_projects', project, hours FROM p
      UNION ALL SELECT 'dim_roles', role, hours FROM p UNION ALL SELECT 'dim_persons', name, hours FROM p
      UNION ALL SELECT 'dim_tasks', task, hours FROM p),
t AS (SELECT dimension, form, count(*) AS fact_rows, sum(hours) AS hours FROM u GROUP BY 1, 2)
SELECT m.dimension, substr(sha256(m.form), 1, 15) AS member_id, member_name, spellings, coalesce(fact_rows, 0) AS fact_rows,
       coalesce(hours, 0) AS hours
FROM m LEFT JOIN t ON m.dimension = t.dimension AND m.form = t.form
