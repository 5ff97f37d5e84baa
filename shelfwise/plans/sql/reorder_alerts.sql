WITH inv AS (SELECT DISTINCT * FROM fact_inventory)
SELECT i.inventory_id, i.store_id, s.store_name, s.region, p.product_name, p.category, i.qty_on_hand,
       i.reorder_level, i.status, i.last_restocked,
       CAST(date_diff('day', i.last_restocked, DATE '2024-12-31') AS INTEGER) AS days_since_restock
FROM inv i JOIN dim_stores s ON i.store_id = s.store_id JOIN dim_products p ON i.product_id = p.product_id
WHERE i.qty_on_hand <= i.reorder_level
ORDER BY i.qty_on_hand, i.inventory_id
