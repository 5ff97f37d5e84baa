WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
g AS (SELECT p.product_name, p.category, p.subcategory, p.brand, sum(l.quantity) AS units,
             sum(l.total_revenue) AS revenue, sum(l.gross_profit) AS profit, count(*) AS txns
      FROM lines l JOIN dim_products p ON l.product_id = p.product_id
      WHERE p.category IS NOT NULL AND p.subcategory IS NOT NULL AND p.brand IS NOT NULL
      GROUP BY 1, 2, 3, 4),
r AS (SELECT *, rank() OVER (ORDER BY revenue DESC) AS rnk FROM g)
SELECT CAST(rnk AS INTEGER) AS rank, product_name, category, subcategory, brand, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(profit AS DECIMAL(22,2)) AS profit, CAST(txns AS BIGINT) AS txns,
       profit::DOUBLE / NULLIF(revenue::DOUBLE, 0) AS margin, revenue::DOUBLE / NULLIF(units::DOUBLE, 0) AS avg_price
FROM r ORDER BY revenue DESC, product_name, category, subcategory, brand LIMIT 50
