WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
d AS (SELECT date, sum(total_revenue) AS revenue FROM lines GROUP BY date)
SELECT date, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS t,
       CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS dow
FROM d
