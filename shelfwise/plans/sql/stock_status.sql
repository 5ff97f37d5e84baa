WITH inv AS (SELECT DISTINCT * FROM fact_inventory)
SELECT i.inventory_id, i.store_id, i.product_id, i.qty_on_hand, p.reorder_level,
       CASE WHEN i.qty_on_hand IS NULL THEN NULL WHEN i.qty_on_hand = 0 THEN 'Out of Stock'
            WHEN i.qty_on_hand > 0 AND p.reorder_level IS NULL THEN NULL
            WHEN i.qty_on_hand < p.reorder_level THEN 'Low Stock' ELSE 'In Stock' END AS status
FROM inv i LEFT JOIN dim_products p ON i.product_id = p.product_id
