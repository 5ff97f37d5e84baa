WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
g AS (
  SELECT year(l.date) AS year, month(l.date) AS month, s.region, s.store_type,
         sum(l.total_revenue) AS total_revenue, sum(l.total_cost) AS total_cost,
         sum(l.gross_profit) AS gross_profit, count(*) AS num_transactions,
         count(DISTINCT l.customer_id) AS unique_customers,
         CAST(sum(l.gross_profit) * 100 AS HUGEINT) AS n, CAST(sum(l.total_revenue) * 100 AS HUGEINT) AS d
  FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
  GROUP BY 1, 2, 3, 4)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       strftime(make_date(year, month, 1), '%B') AS month_name, region, store_type,
       CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue, CAST(total_cost AS DECIMAL(22,2)) AS total_cost,
       CAST(gross_profit AS DECIMAL(22,2)) AS gross_profit, CAST(num_transactions AS BIGINT) AS num_transactions,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(CASE WHEN d = 0 THEN NULL
                 ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                           * ((abs(n) * 20000 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            END AS DECIMAL(10,2)) AS gp_margin_pct
FROM g
