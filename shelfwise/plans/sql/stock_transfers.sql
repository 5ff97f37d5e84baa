WITH r AS (SELECT inventory_id, store_id, product_id, region, qty_on_hand AS qty, reorder_level - qty_on_hand AS missing
           FROM (SELECT DISTINCT inventory_id, store_id, product_id, qty_on_hand, reorder_level FROM fact_inventory) JOIN dim_stores USING (store_id)
           WHERE product_id IS NOT NULL AND region IS NOT NULL),
need AS (SELECT *, sum(missing) OVER w AS hi FROM r WHERE missing > 0
         WINDOW w AS (PARTITION BY product_id, region ORDER BY qty, inventory_id ROWS UNBOUNDED PRECEDING)),
spare AS (SELECT *, sum(-missing) OVER w AS hi FROM r WHERE missing < 0
          WINDOW w AS (PARTITION BY product_id, region ORDER BY missing, inventory_id ROWS UNBOUNDED PRECEDING))
SELECT s.inventory_id AS from_inventory_id, n.inventory_id AS to_inventory_id, s.store_id AS from_store_id, n.store_id AS to_store_id,
       product_id, region, CAST(least(s.hi, n.hi) - greatest(s.hi + s.missing, n.hi - n.missing) AS BIGINT) AS units
FROM spare s JOIN need n USING (product_id, region)
WHERE least(s.hi, n.hi) > greatest(s.hi + s.missing, n.hi - n.missing)
