WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM fact_transactions),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM b)
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(month(date_id) AS INTEGER) AS month, strftime(date_id, '%B') AS month_name,
       CAST(week(date_id) AS INTEGER) AS week, CAST(dayofweek(date_id) AS INTEGER) AS day_of_week,
       strftime(date_id, '%A') AS day_name, dayofweek(date_id) IN (0, 6) AS is_weekend, false AS is_holiday,
       CAST(year(date_id) AS INTEGER) AS fiscal_year, CAST(quarter(date_id) AS INTEGER) AS fiscal_quarter
FROM d
