WITH lines AS (SELECT DISTINCT * FROM fact_transactions)
SELECT s.region, CAST(sum(l.total_revenue) AS DECIMAL(22,2)) AS revenue
FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
GROUP BY s.region
ORDER BY revenue, s.region NULLS FIRST
