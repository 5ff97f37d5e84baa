WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
j AS (SELECT p.category, p.subcategory, l.total_revenue, l.gross_profit, l.quantity
      FROM lines l JOIN dim_products p ON l.product_id = p.product_id)
SELECT CAST(GROUPING(category) + GROUPING(subcategory) AS INTEGER) AS level, category, subcategory,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(22,2)) AS profit,
       CAST(sum(quantity) AS BIGINT) AS units,
       sum(gross_profit)::DOUBLE / NULLIF(sum(total_revenue)::DOUBLE, 0) AS margin
FROM j
GROUP BY ROLLUP (category, subcategory)
