WITH lines AS (SELECT DISTINCT * FROM fact_transactions)
SELECT CAST(year(l.date) AS INTEGER) AS year, CAST(month(l.date) AS INTEGER) AS month, s.region,
       CAST(sum(l.total_revenue) AS DECIMAL(22,2)) AS revenue
FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3 NULLS LAST
