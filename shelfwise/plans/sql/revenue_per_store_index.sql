WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
r AS (SELECT s.region, sum(l.total_revenue) AS revenue
      FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
      WHERE s.region IS NOT NULL GROUP BY s.region),
c AS (SELECT region, count(*) AS stores FROM dim_stores WHERE region IS NOT NULL GROUP BY region),
n AS (SELECT (SELECT sum(revenue) FROM r)::DOUBLE / NULLIF((SELECT sum(stores) FROM c)::DOUBLE, 0) AS network)
SELECT r.region, CAST(r.revenue AS DECIMAL(22,2)) AS revenue, CAST(c.stores AS BIGINT) AS stores,
       r.revenue::DOUBLE / c.stores::DOUBLE AS revenue_per_store,
       (r.revenue::DOUBLE / c.stores::DOUBLE - n.network) / NULLIF(n.network, 0) * 100 AS gap_pct
FROM r JOIN c ON r.region = c.region CROSS JOIN n
