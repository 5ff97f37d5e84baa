WITH lines AS (SELECT DISTINCT * FROM fact_transactions)
SELECT s.city, CAST(sum(l.total_revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(count(DISTINCT l.store_id) AS BIGINT) AS stores
FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
GROUP BY s.city
