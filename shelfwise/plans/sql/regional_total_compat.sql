WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
cur AS (SELECT s.region, p.category, l.customer_id, l.total_revenue, l.gross_profit
        FROM lines l JOIN dim_stores s ON l.store_id = s.store_id JOIN dim_products p ON l.product_id = p.product_id
        WHERE l.date >= DATE '2024-01-01' AND l.date < DATE '2025-01-01'),
kept AS (SELECT region, sum(total_revenue) AS revenue, sum(gross_profit) AS profit, count(*) AS txns,
                count(DISTINCT customer_id) AS customers, avg(total_revenue::DOUBLE) AS aov,
                (SELECT count(*) FROM dim_stores d WHERE d.region = cur.region) AS store_count
         FROM cur
         WHERE region IN (SELECT s.region FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
                          WHERE l.date >= DATE '2023-01-01' AND l.date < DATE '2024-01-01')
         GROUP BY region HAVING count(category) > 0)
SELECT 'TOTAL' AS region, CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(22,2)) AS profit,
       sum(profit)::DOUBLE / NULLIF(sum(revenue)::DOUBLE, 0) AS margin, CAST(coalesce(sum(txns), 0) AS BIGINT) AS txns,
       CAST(coalesce(sum(customers), 0) AS BIGINT) AS customers, avg(aov) AS aov, CAST(NULL AS DOUBLE) AS yoy,
       CAST(NULL AS VARCHAR) AS top_category, CAST(coalesce(sum(store_count), 0) AS BIGINT) AS store_count
FROM kept
