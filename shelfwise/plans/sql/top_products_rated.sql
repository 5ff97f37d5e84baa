WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
reviews AS (SELECT DISTINCT * FROM fact_reviews),
g AS (SELECT p.product_name, p.category, sum(l.total_revenue) AS revenue, sum(l.quantity) AS units
      FROM lines l JOIN dim_products p ON l.product_id = p.product_id GROUP BY p.product_name, p.category),
rv AS (SELECT p.product_name, p.category, sum(r.rating) AS rs, count(r.rating) AS rn
       FROM reviews r JOIN dim_products p ON r.product_id = p.product_id GROUP BY p.product_name, p.category),
j AS (SELECT g.*, rv.rs, rv.rn, rank() OVER (ORDER BY g.revenue DESC) AS rnk
      FROM g LEFT JOIN rv ON g.product_name IS NOT DISTINCT FROM rv.product_name
                          AND g.category IS NOT DISTINCT FROM rv.category)
SELECT CAST(rnk AS INTEGER) AS rank, product_name, category, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(units AS BIGINT) AS units,
       CAST(CASE WHEN rn > 0 THEN CAST((CASE WHEN rs < 0 THEN -1 ELSE 1 END) * ((abs(rs) * 200 + rn) // (2 * rn))
                 AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_rating
FROM j ORDER BY revenue DESC, product_name, category NULLS FIRST LIMIT 10
