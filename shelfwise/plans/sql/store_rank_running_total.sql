WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
s AS (SELECT st.region, st.store_name, sum(l.total_revenue) AS store_revenue
      FROM lines l JOIN dim_stores st ON l.store_id = st.store_id
      WHERE l.date >= DATE '2024-01-01' AND l.date < DATE '2025-01-01'
      GROUP BY st.region, st.store_name)
SELECT region, store_name, CAST(store_revenue AS DECIMAL(22,2)) AS store_revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY store_revenue DESC) AS INTEGER) AS region_rank,
       CAST(sum(store_revenue) OVER (PARTITION BY region ORDER BY store_revenue DESC
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_regional_total
FROM s
