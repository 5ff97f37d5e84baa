WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
y AS (SELECT year(date) AS year, sum(total_revenue) AS revenue,
             coalesce(sum(CASE WHEN month(date) IN (11, 12) THEN total_revenue END), 0) AS peak_revenue
      FROM lines GROUP BY 1)
SELECT CAST(year AS INTEGER) AS year, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(peak_revenue AS DECIMAL(22,2)) AS peak_revenue,
       peak_revenue::DOUBLE / NULLIF(revenue::DOUBLE, 0) AS peak_share
FROM y
