WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
a AS (SELECT product_id, sum(quantity) AS units_sold, sum(total_revenue) AS total_revenue,
             sum(gross_profit) AS gross_profit,
             CAST(sum(final_unit_price) * 100 AS HUGEINT) AS price_cents, count(final_unit_price) AS price_n,
             CAST(sum(gross_profit) * 100 AS HUGEINT) AS n, CAST(sum(total_revenue) * 100 AS HUGEINT) AS d
      FROM lines GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, p.subcategory, p.brand,
       CAST(a.units_sold AS BIGINT) AS units_sold, CAST(a.total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(a.gross_profit AS DECIMAL(22,2)) AS gross_profit,
       CAST(CASE WHEN a.price_n = 0 THEN NULL
                 ELSE CAST((CASE WHEN a.price_cents < 0 THEN -1 ELSE 1 END)
                           * ((abs(a.price_cents) * 2 + a.price_n) // (2 * a.price_n)) AS DECIMAL(38,0)) * 0.01
            END AS DECIMAL(10,2)) AS avg_selling_price,
       CAST(CASE WHEN a.d = 0 THEN NULL
                 ELSE CAST((CASE WHEN (a.n < 0) <> (a.d < 0) THEN -1 ELSE 1 END)
                           * ((abs(a.n) * 20000 + abs(a.d)) // (2 * abs(a.d))) AS DECIMAL(38,0)) * 0.01
            END AS DECIMAL(10,2)) AS margin_pct
FROM a JOIN dim_products p ON a.product_id = p.product_id
