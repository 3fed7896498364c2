-- Names equal after NFC, lower case and white-space folding but spelled differently.
WITH a AS (SELECT name, count(*) AS ar FROM allocations WHERE name IS NOT NULL GROUP BY 1),
t AS (SELECT name, count(*) AS er FROM time_entries WHERE name IS NOT NULL GROUP BY 1),
n AS (SELECT coalesce(a.name, t.name) AS name, coalesce(ar, 0) AS ar, coalesce(er, 0) AS er
      FROM a FULL JOIN t ON a.name = t.name),
f AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS norm_name FROM n),
c AS (SELECT norm_name, arg_min(name, (-ar, name)) AS canonical FROM f WHERE ar > 0 GROUP BY 1)
SELECT f.norm_name, count(*) AS variants, list_sort(list(f.name)) AS spellings,
       CAST(sum(CASE WHEN c.canonical IS NULL OR f.name <> c.canonical THEN er ELSE 0 END) AS BIGINT) AS entries
FROM f LEFT JOIN c ON f.norm_name = c.norm_name
GROUP BY 1 HAVING count(*) >= 2
