WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, sum(total_revenue) AS revenue,
             sum(gross_profit) AS profit, count(*) AS txns
      FROM lines GROUP BY 1)
SELECT month_start, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(profit AS DECIMAL(22,2)) AS profit,
       CAST(txns AS BIGINT) AS txns, profit::DOUBLE / NULLIF(revenue::DOUBLE, 0) * 100 AS margin_pct,
       avg(profit::DOUBLE / NULLIF(revenue::DOUBLE, 0) * 100) OVER () AS mean_margin_pct
FROM m
