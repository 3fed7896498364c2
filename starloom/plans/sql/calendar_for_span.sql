-- Calendar over the span of valid entry dates.
WITH s AS (SELECT min(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END) AS lo, max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END) AS hi FROM time_entries)
SELECT CAST(d AS DATE) AS date, dayname(d) AS day_of_week, CAST(isodow(d) AS BIGINT) AS day_of_week_number,
       CAST(day(d) AS BIGINT) AS day_of_month, CAST(dayofyear(d) AS BIGINT) AS day_of_year,
       CAST(weekofyear(d) AS BIGINT) AS week_of_year, CAST(month(d) AS BIGINT) AS month,
       monthname(d) AS month_name, CAST(quarter(d) AS BIGINT) AS quarter, CAST(year(d) AS BIGINT) AS year,
       isodow(d) >= 6 AS is_weekend
FROM s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
