WITH lines AS (SELECT DISTINCT * FROM fact_transactions)
SELECT CAST(count(*) AS BIGINT) AS line_count, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(22,2)) AS profit,
       sum(gross_profit)::DOUBLE / NULLIF(sum(total_revenue)::DOUBLE, 0) * 100 AS margin_pct
FROM lines
