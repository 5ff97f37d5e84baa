WITH inv AS (SELECT DISTINCT * FROM fact_inventory)
SELECT i.inventory_id, s.store_name, s.region, p.product_name, p.category, i.qty_on_hand,
       i.reorder_level, i.status
FROM inv i JOIN dim_stores s ON i.store_id = s.store_id JOIN dim_products p ON i.product_id = p.product_id
WHERE i.status IN ('Low Stock', 'Out of Stock')
ORDER BY i.qty_on_hand NULLS LAST, i.inventory_id LIMIT 60
