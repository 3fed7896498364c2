-- Each date text with its strict ISO and month/day/year readings.
SELECT date AS date_text, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS iso_date,
       CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS mdy_date,
       count(*) AS rows
FROM time_entries GROUP BY date
