WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
m AS (SELECT year(date) AS year, month(date) AS month, sum(total_revenue) AS revenue, sum(gross_profit) AS profit,
             count(*) AS txns, count(DISTINCT customer_id) AS customers
      FROM lines GROUP BY 1, 2)
SELECT strftime(make_date(year, month, 1), '%b %Y') AS label, CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(profit AS DECIMAL(22,2)) AS profit, profit::DOUBLE / NULLIF(revenue::DOUBLE, 0) AS margin,
       CAST(txns AS BIGINT) AS txns, CAST(customers AS BIGINT) AS customers,
       revenue::DOUBLE / NULLIF(txns::DOUBLE, 0) AS aov,
       revenue::DOUBLE / NULLIF((lag(revenue) OVER (ORDER BY year, month))::DOUBLE, 0) - 1 AS growth
FROM m
