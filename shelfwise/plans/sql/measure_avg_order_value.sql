WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
g AS (SELECT s.region, CAST(year(l.date) AS INTEGER) AS year, CAST(month(l.date) AS INTEGER) AS month,
             sum(l.total_revenue) AS revenue, sum(l.gross_profit) AS profit, count(*) AS lines
      FROM lines l JOIN dim_stores s ON l.store_id = s.store_id GROUP BY 1, 2, 3)
SELECT region, year, month, coalesce(revenue::DOUBLE / NULLIF(lines::DOUBLE, 0), 0.0) AS avg_order_value FROM g
