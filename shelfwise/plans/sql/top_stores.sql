WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
s AS (SELECT st.store_name, sum(l.total_revenue) AS revenue, sum(l.gross_profit) AS profit, count(*) AS txns
      FROM lines l JOIN dim_stores st ON l.store_id = st.store_id GROUP BY st.store_name),
m AS (SELECT *, profit::DOUBLE / NULLIF(revenue::DOUBLE, 0) * 100 AS margin_pct FROM s),
a AS (SELECT *, avg(margin_pct) OVER () AS mean_margin FROM m)
SELECT store_name, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(profit AS DECIMAL(22,2)) AS profit,
       CAST(txns AS BIGINT) AS txns, margin_pct, margin_pct >= mean_margin AS above_avg
FROM a ORDER BY revenue DESC, store_name LIMIT 10
