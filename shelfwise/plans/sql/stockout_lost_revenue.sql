WITH inv AS (SELECT DISTINCT * FROM fact_inventory), lines AS (SELECT DISTINCT * FROM fact_transactions),
r AS (SELECT store_id, product_id, sum(total_revenue) AS rev FROM lines
      WHERE date >= DATE '2024-12-31' - INTERVAL 364 DAY AND date <= DATE '2024-12-31' GROUP BY 1, 2)
SELECT i.inventory_id, i.store_id, i.product_id, CAST(coalesce(r.rev, 0) AS DECIMAL(22,2)) AS revenue_365,
       coalesce(r.rev, 0)::DOUBLE / 365.0::DOUBLE AS avg_daily_revenue,
       coalesce(r.rev, 0)::DOUBLE / 365.0::DOUBLE * 30.0::DOUBLE AS lost_revenue
FROM inv i LEFT JOIN r ON i.store_id = r.store_id AND i.product_id = r.product_id
WHERE i.qty_on_hand = 0
