-- calendar_days: the calendar from 2020-01-01 to 2030-12-31 with ISO week and month start.
SELECT CAST(d AS DATE) AS date_day, CAST(weekofyear(d) AS INTEGER) AS iso_week_number,
    CAST(date_trunc('month', d) AS DATE) AS month_start_date
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d)
