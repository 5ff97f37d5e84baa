WITH lines AS (SELECT DISTINCT * FROM fact_transactions WHERE year(date) IN (2023, 2024)),
s AS (SELECT product_id, coalesce(sum(total_revenue) FILTER (year(date) = 2023), 0) AS base_revenue,
             coalesce(sum(total_revenue) FILTER (year(date) = 2024), 0) AS revenue,
             coalesce(sum(quantity) FILTER (year(date) = 2023), 0) AS base_units,
             coalesce(sum(quantity) FILTER (year(date) = 2024), 0) AS units
      FROM lines GROUP BY product_id),
p AS (SELECT *, base_units > 0 AND units > 0 AS sold,
             CAST((units - base_units) * CAST(base_revenue * 100 AS HUGEINT) AS HUGEINT) AS part FROM s),
e AS (SELECT *, CASE WHEN sold THEN CAST(sign(part) * ((2 * abs(part) + base_units) // (2 * base_units)) AS DECIMAL(22,2)) / 100
                     ELSE 0 END AS volume FROM p),
v AS (SELECT *, CAST(round(volume, 2) AS DECIMAL(22,2)) AS volume_effect FROM e)
SELECT product_id, CAST(base_revenue AS DECIMAL(22,2)) AS base_revenue, CAST(revenue AS DECIMAL(22,2)) AS revenue, volume_effect,
       CAST(CASE WHEN sold THEN revenue - base_revenue - volume_effect ELSE 0 END AS DECIMAL(22,2)) AS price_effect,
       CAST(CASE WHEN sold THEN 0 ELSE revenue - base_revenue END AS DECIMAL(22,2)) AS range_effect
FROM v
