SELECT 'dim_stores' AS table_name, CAST((SELECT count(*) FROM dim_stores) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM dim_stores)) AS BIGINT) AS rows_written
UNION ALL
SELECT 'dim_products' AS table_name, CAST((SELECT count(*) FROM dim_products) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM dim_products)) AS BIGINT) AS rows_written
UNION ALL
SELECT 'dim_customers' AS table_name, CAST((SELECT count(*) FROM dim_customers) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (lifetime_orders) FROM dim_customers)) AS BIGINT) AS rows_written
UNION ALL
SELECT 'fact_transactions' AS table_name, CAST((SELECT count(*) FROM fact_transactions) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fact_transactions)) AS BIGINT) AS rows_written
UNION ALL
SELECT 'fact_inventory' AS table_name, CAST((SELECT count(*) FROM fact_inventory) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * REPLACE (coalesce(snapshot_date, DATE '2024-12-31') AS snapshot_date) FROM fact_inventory)) AS BIGINT) AS rows_written
UNION ALL
SELECT 'fact_reviews' AS table_name, CAST((SELECT count(*) FROM fact_reviews) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fact_reviews)) AS BIGINT) AS rows_written
