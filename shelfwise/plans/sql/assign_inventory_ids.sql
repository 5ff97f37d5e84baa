WITH p AS (SELECT DISTINCT store_id, product_id FROM fact_inventory
           WHERE store_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (ORDER BY store_id COLLATE "C", product_id COLLATE "C") AS pair_id FROM p)
SELECT store_id, product_id, CAST(pair_id AS BIGINT) AS pair_id, 'INV' || lpad(CAST(pair_id AS VARCHAR), 10, '0') AS pair_code
FROM n
