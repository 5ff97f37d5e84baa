WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
g AS (SELECT p.product_name, p.category, sum(l.total_revenue) AS revenue, sum(l.quantity) AS units
      FROM lines l JOIN dim_products p ON l.product_id = p.product_id GROUP BY p.product_name, p.category),
r AS (SELECT *, rank() OVER (ORDER BY revenue DESC) AS rnk FROM g)
SELECT CAST(rnk AS INTEGER) AS rank, product_name, category, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(units AS BIGINT) AS units
FROM r ORDER BY revenue DESC, product_name, category NULLS FIRST LIMIT 10
