WITH standard(code, name) AS (VALUES
    ('region', 'North'), ('region', 'South'), ('region', 'East'), ('region', 'West'), ('region', 'Central'),
    ('store_type', 'Flagship'), ('store_type', 'Standard'), ('store_type', 'Express'),
    ('loyalty_tier', 'New'), ('loyalty_tier', 'Bronze'), ('loyalty_tier', 'Silver'), ('loyalty_tier', 'Gold'),
    ('gender', 'M'), ('gender', 'F'), ('gender', 'Other'),
    ('payment_method', 'Credit Card'), ('payment_method', 'Debit Card'), ('payment_method', 'Cash'), ('payment_method', 'Mobile Pay'),
    ('channel', 'In-Store'), ('channel', 'Online'),
    ('status', 'In Stock'), ('status', 'Low Stock'), ('status', 'Out of Stock'),
    ('sentiment', 'Positive'), ('sentiment', 'Neutral'), ('sentiment', 'Negative')),
dim_stores_rows AS (SELECT * REPLACE (
    coalesce((SELECT name FROM standard WHERE code = 'region' AND lower(name) = lower(trim(region, chr(9) || chr(10) || chr(13) || ' '))), region) AS region,
    coalesce((SELECT name FROM standard WHERE code = 'store_type' AND lower(name) = lower(trim(store_type, chr(9) || chr(10) || chr(13) || ' '))), store_type) AS store_type),
    region AS old_region, store_type AS old_store_type FROM dim_stores),
dim_customers_rows AS (SELECT * REPLACE (
    coalesce((SELECT name FROM standard WHERE code = 'loyalty_tier' AND lower(name) = lower(trim(loyalty_tier, chr(9) || chr(10) || chr(13) || ' '))), loyalty_tier) AS loyalty_tier,
    coalesce((SELECT name FROM standard WHERE code = 'gender' AND lower(name) = lower(trim(gender, chr(9) || chr(10) || chr(13) || ' '))), gender) AS gender),
    loyalty_tier AS old_loyalty_tier, gender AS old_gender FROM dim_customers),
fact_transactions_rows AS (SELECT * REPLACE (
    coalesce((SELECT name FROM standard WHERE code = 'payment_method' AND lower(name) = lower(trim(payment_method, chr(9) || chr(10) || chr(13) || ' '))), payment_method) AS payment_method,
    coalesce((SELECT name FROM standard WHERE code = 'channel' AND lower(name) = lower(trim(channel, chr(9) || chr(10) || chr(13) || ' '))), channel) AS channel),
    payment_method AS old_payment_method, channel AS old_channel FROM fact_transactions),
fact_inventory_rows AS (SELECT * REPLACE (
    coalesce((SELECT name FROM standard WHERE code = 'status' AND lower(name) = lower(trim(status, chr(9) || chr(10) || chr(13) || ' '))), status) AS status),
    status AS old_status FROM fact_inventory),
fact_reviews_rows AS (SELECT * REPLACE (
    coalesce((SELECT name FROM standard WHERE code = 'sentiment' AND lower(name) = lower(trim(sentiment, chr(9) || chr(10) || chr(13) || ' '))), sentiment) AS sentiment),
    sentiment AS old_sentiment FROM fact_reviews)
SELECT 'dim_stores' AS table_name, 'region' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_region, old_store_type) FROM dim_stores_rows)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_region, old_store_type) FROM dim_stores_rows WHERE old_region <> region)) AS changed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_region, old_store_type) FROM dim_stores_rows)
        WHERE region NOT IN (SELECT name FROM standard WHERE code = 'region')) AS unknown
UNION ALL
SELECT 'dim_stores' AS table_name, 'store_type' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_region, old_store_type) FROM dim_stores_rows)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_region, old_store_type) FROM dim_stores_rows WHERE old_store_type <> store_type)) AS changed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_region, old_store_type) FROM dim_stores_rows)
        WHERE store_type NOT IN (SELECT name FROM standard WHERE code = 'store_type')) AS unknown
UNION ALL
SELECT 'dim_customers' AS table_name, 'loyalty_tier' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_loyalty_tier, old_gender) FROM dim_customers_rows)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_loyalty_tier, old_gender) FROM dim_customers_rows WHERE old_loyalty_tier <> loyalty_tier)) AS changed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_loyalty_tier, old_gender) FROM dim_customers_rows)
        WHERE loyalty_tier NOT IN (SELECT name FROM standard WHERE code = 'loyalty_tier')) AS unknown
UNION ALL
SELECT 'dim_customers' AS table_name, 'gender' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_loyalty_tier, old_gender) FROM dim_customers_rows)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_loyalty_tier, old_gender) FROM dim_customers_rows WHERE old_gender <> gender)) AS changed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_loyalty_tier, old_gender) FROM dim_customers_rows)
        WHERE gender NOT IN (SELECT name FROM standard WHERE code = 'gender')) AS unknown
UNION ALL
SELECT 'fact_transactions' AS table_name, 'payment_method' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_payment_method, old_channel) FROM fact_transactions_rows)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_payment_method, old_channel) FROM fact_transactions_rows WHERE old_payment_method <> payment_method)) AS changed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_payment_method, old_channel) FROM fact_transactions_rows)
        WHERE payment_method NOT IN (SELECT name FROM standard WHERE code = 'payment_method')) AS unknown
UNION ALL
SELECT 'fact_transactions' AS table_name, 'channel' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_payment_method, old_channel) FROM fact_transactions_rows)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_payment_method, old_channel) FROM fact_transactions_rows WHERE old_channel <> channel)) AS changed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_payment_method, old_channel) FROM fact_transactions_rows)
        WHERE channel NOT IN (SELECT name FROM standard WHERE code = 'channel')) AS unknown
UNION ALL
SELECT 'fact_inventory' AS table_name, 'status' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_status) FROM fact_inventory_rows)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_status) FROM fact_inventory_rows WHERE old_status <> status)) AS changed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_status) FROM fact_inventory_rows)
        WHERE status NOT IN (SELECT name FROM standard WHERE code = 'status')) AS unknown
UNION ALL
SELECT 'fact_reviews' AS table_name, 'sentiment' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_sentiment) FROM fact_reviews_rows)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_sentiment) FROM fact_reviews_rows WHERE old_sentiment <> sentiment)) AS changed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (old_sentiment) FROM fact_reviews_rows)
        WHERE sentiment NOT IN (SELECT name FROM standard WHERE code = 'sentiment')) AS unknown
