WITH inv AS (SELECT DISTINCT * FROM fact_inventory)
SELECT p.category, CAST(sum(i.qty_on_hand) AS BIGINT) AS units,
       CAST(sum(i.qty_on_hand * p.unit_cost) AS DECIMAL(22,2)) AS stock_value,
       CAST(count(*) FILTER (WHERE i.qty_on_hand = 0) AS BIGINT) AS out_of_stock
FROM inv i JOIN dim_products p ON i.product_id = p.product_id GROUP BY p.category
