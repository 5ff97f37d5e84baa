WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
q AS (SELECT year(date) AS year, quarter(date) AS quarter, sum(total_revenue) AS revenue FROM lines GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       revenue::DOUBLE / NULLIF((lag(revenue) OVER (ORDER BY year, quarter))::DOUBLE, 0) - 1 AS growth
FROM q
