WITH inv AS (SELECT DISTINCT * FROM fact_inventory)
SELECT CAST(count(*) AS BIGINT) AS total_skus,
       CAST(count(*) FILTER (WHERE status = 'In Stock') AS BIGINT) AS in_stock,
       CAST(count(*) FILTER (WHERE status = 'Low Stock') AS BIGINT) AS low_stock,
       CAST(count(*) FILTER (WHERE status = 'Out of Stock') AS BIGINT) AS out_of_stock,
       CAST(count(*) FILTER (WHERE status IN ('Low Stock', 'Out of Stock')) AS BIGINT) AS alerts
FROM inv
