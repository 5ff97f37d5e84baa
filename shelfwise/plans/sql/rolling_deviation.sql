WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
d AS (SELECT date, sum(total_revenue)::DOUBLE AS revenue FROM lines GROUP BY date),
r AS (SELECT date, revenue, avg(revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling7
      FROM d)
SELECT date, revenue, rolling7, coalesce((revenue - rolling7) / NULLIF(rolling7, 0), 0.0) AS pct_vs_roll
FROM r
