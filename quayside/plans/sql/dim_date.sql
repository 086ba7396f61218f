-- dim_date: calendar from 2020-01-01 to 2030-12-31 with ISO week and weekday (1 = Monday).
SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year_number, CAST(quarter(d) AS INTEGER) AS quarter_number,
    CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%b') AS month_name,
    CAST(date_trunc('month', d) AS DATE) AS month_start_date, CAST(weekofyear(d) AS INTEGER) AS iso_week_number,
    CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS iso_day_of_week,
    strftime(d, '%a') AS day_name, isodow(d) >= 6 AS is_weekend
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d)
