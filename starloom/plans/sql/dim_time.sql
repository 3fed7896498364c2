-- Default calendar, 2020-01-01 to 2030-12-31.
SELECT CAST(d AS DATE) AS date, dayname(d) AS day_of_week, CAST(isodow(d) AS BIGINT) AS day_of_week_number,
       CAST(day(d) AS BIGINT) AS day_of_month, CAST(dayofyear(d) AS BIGINT) AS day_of_year,
       CAST(weekofyear(d) AS BIGINT) AS week_of_year, CAST(month(d) AS BIGINT) AS month,
       monthname(d) AS month_name, CAST(quarter(d) AS BIGINT) AS quarter, CAST(year(d) AS BIGINT) AS year,
       isodow(d) >= 6 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) g(d)
