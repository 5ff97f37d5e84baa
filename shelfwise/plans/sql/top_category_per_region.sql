WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
g AS (SELECT s.region, p.category, sum(l.total_revenue) AS revenue
      FROM lines l JOIN dim_stores s ON l.store_id = s.store_id JOIN dim_products p ON l.product_id = p.product_id
      WHERE l.date >= DATE '2024-01-01' AND l.date < DATE '2025-01-01'
        AND s.region IS NOT NULL AND p.category IS NOT NULL
      GROUP BY s.region, p.category),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC, category) AS n FROM g)
SELECT region, category, CAST(revenue AS DECIMAL(22,2)) AS revenue FROM r WHERE n = 1
