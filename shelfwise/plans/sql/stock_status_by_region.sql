WITH inv AS (SELECT DISTINCT * FROM fact_inventory)
SELECT s.region,
       CAST(count(*) FILTER (WHERE i.status = 'In Stock') AS BIGINT) AS in_stock,
       CAST(count(*) FILTER (WHERE i.status = 'Low Stock') AS BIGINT) AS low_stock,
       CAST(count(*) FILTER (WHERE i.status = 'Out of Stock') AS BIGINT) AS out_of_stock,
       CAST(count(*) FILTER (WHERE i.status IS NULL OR i.status NOT IN ('In Stock', 'Low Stock', 'Out of Stock'))
            AS BIGINT) AS other
FROM inv i JOIN dim_stores s ON i.store_id = s.store_id GROUP BY s.region
