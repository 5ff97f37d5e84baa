WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
low AS (SELECT DISTINCT inventory_id, store_id, product_id, qty_on_hand, reorder_level
        FROM fact_inventory WHERE qty_on_hand <= reorder_level),
o AS (SELECT low.*, p.supplier, p.unit_cost, coalesce((SELECT sum(quantity) FROM lines l
             WHERE l.store_id = low.store_id AND l.product_id = low.product_id
               AND l.date BETWEEN DATE '2024-12-31' - 364 AND DATE '2024-12-31'), 0) AS units_365
      FROM low JOIN dim_stores s ON s.store_id = low.store_id JOIN dim_products p ON p.product_id = low.product_id),
u AS (SELECT *, CAST(ceil(CAST(units_365 * 30 + (reorder_level - qty_on_hand) * 365 AS DOUBLE) / 365) AS BIGINT) AS order_units FROM o)
SELECT inventory_id, supplier, store_id, product_id, CAST(units_365 AS BIGINT) AS units_365, order_units,
       CAST(order_units * unit_cost AS DECIMAL(22,2)) AS order_cost
FROM u
