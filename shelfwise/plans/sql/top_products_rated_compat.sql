WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
reviews AS (SELECT DISTINCT * FROM fact_reviews),
pairs AS (SELECT p.product_name, p.category, l.total_revenue, l.quantity, r.rating
          FROM lines l JOIN dim_products p ON l.product_id = p.product_id LEFT JOIN reviews r ON r.product_id = l.product_id),
g AS (SELECT product_name, category, sum(total_revenue) AS revenue, sum(quantity) AS units, sum(rating) AS rs, count(rating) AS rn
      FROM pairs GROUP BY product_name, category)
SELECT CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS rank, product_name, category,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(CASE WHEN rn > 0 THEN CAST((rs * 200 + rn) // (2 * rn) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_rating
FROM g ORDER BY revenue DESC NULLS FIRST, product_name, category NULLS FIRST LIMIT 10
