WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
c AS (SELECT p.category, sum(l.total_revenue) AS revenue, sum(l.gross_profit) AS profit
      FROM lines l JOIN dim_products p ON l.product_id = p.product_id GROUP BY p.category)
SELECT category, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       revenue::DOUBLE / NULLIF((sum(revenue) OVER ())::DOUBLE, 0) * 100 AS share_pct,
       profit::DOUBLE / NULLIF(revenue::DOUBLE, 0) * 100 AS margin_pct
FROM c
ORDER BY revenue DESC, category
