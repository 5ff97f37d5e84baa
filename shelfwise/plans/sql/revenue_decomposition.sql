WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
j AS (SELECT s.region, s.store_type, p.category, p.subcategory, l.product_id, l.total_revenue
      FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
      JOIN dim_products p ON l.product_id = p.product_id),
r AS (SELECT CAST(5 - GROUPING(region) - GROUPING(store_type) - GROUPING(category) - GROUPING(subcategory)
                  - GROUPING(product_id) AS INTEGER) AS depth,
             region, store_type, category, subcategory, product_id, sum(total_revenue) AS revenue
      FROM j GROUP BY ROLLUP (region, store_type, category, subcategory, product_id))
SELECT depth, region, store_type, category, subcategory, product_id, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CASE WHEN depth = 0 THEN 1.0
            ELSE revenue::DOUBLE / NULLIF((sum(revenue) OVER (PARTITION BY depth,
                   CASE WHEN depth > 1 THEN region END, CASE WHEN depth > 2 THEN store_type END,
                   CASE WHEN depth > 3 THEN category END, CASE WHEN depth > 4 THEN subcategory END))::DOUBLE, 0)
       END AS share_of_parent
FROM r
