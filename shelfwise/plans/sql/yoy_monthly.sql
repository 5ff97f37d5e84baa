WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
m AS (SELECT year(date) AS year, month(date) AS month, sum(total_revenue) AS revenue FROM lines GROUP BY 1, 2),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY month ORDER BY year) AS prev FROM m),
c AS (SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) AS n, CAST(prev * 100 AS HUGEINT) AS d FROM p)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       strftime(make_date(year, month, 1), '%B') AS month_name,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(prev AS DECIMAL(22,2)) AS prev_year_revenue,
       CAST(CASE WHEN d <> 0 THEN CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                 * ((abs(n) * 20000 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2))
         AS yoy_growth_pct
FROM c
