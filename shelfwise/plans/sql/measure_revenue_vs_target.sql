WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
g AS (SELECT s.region, CAST(year(l.date) AS INTEGER) AS year, CAST(month(l.date) AS INTEGER) AS month,
             sum(l.total_revenue) AS revenue, sum(l.gross_profit) AS profit, count(*) AS lines
      FROM lines l JOIN dim_stores s ON l.store_id = s.store_id GROUP BY 1, 2, 3),
g2 AS (SELECT g.*, p.revenue AS prev FROM g LEFT JOIN g p
             ON g.region IS NOT DISTINCT FROM p.region AND g.year = p.year + 1 AND g.month = p.month)
SELECT region, year, month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       prev::DOUBLE * CAST(1.1 AS DOUBLE) AS target,
       coalesce(revenue::DOUBLE / NULLIF(prev::DOUBLE * CAST(1.1 AS DOUBLE), 0), 0.0) AS revenue_vs_target FROM g2
