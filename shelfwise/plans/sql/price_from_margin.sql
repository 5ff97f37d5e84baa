WITH p AS (SELECT product_id, unit_cost, margin_pct, unit_price,
                  CAST(unit_cost * 100 AS HUGEINT) AS n, CAST((100 - margin_pct) * 100 AS HUGEINT) AS d
           FROM dim_products),
q AS (SELECT *, CAST(CASE WHEN margin_pct < 100 THEN
                 CAST((CASE WHEN n < 0 THEN -1 ELSE 1 END) * ((abs(n) * 20000 + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01
               END AS DECIMAL(12,2)) AS derived_price
      FROM p)
SELECT product_id, unit_cost, margin_pct, derived_price,
       CAST(unit_price - derived_price AS DECIMAL(12,2)) AS price_gap
FROM q
