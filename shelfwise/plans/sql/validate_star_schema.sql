SELECT 'dim_stores' AS table_name, 'pk' AS rule, 'store_id' AS column_name,
       CAST(count(*) - count(DISTINCT store_id) + count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS violations FROM dim_stores
UNION ALL
SELECT 'dim_stores', 'not_null', 'store_name', CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) FROM dim_stores
UNION ALL
SELECT 'dim_stores', 'length', 'store_id', CAST(count(*) FILTER (WHERE length(store_id) > 10) AS BIGINT) FROM dim_stores
UNION ALL
SELECT 'dim_stores', 'length', 'store_name', CAST(count(*) FILTER (WHERE length(store_name) > 100) AS BIGINT) FROM dim_stores
UNION ALL
SELECT 'dim_stores', 'length', 'city', CAST(count(*) FILTER (WHERE length(city) > 60) AS BIGINT) FROM dim_stores
UNION ALL
SELECT 'dim_stores', 'length', 'region', CAST(count(*) FILTER (WHERE length(region) > 30) AS BIGINT) FROM dim_stores
UNION ALL
SELECT 'dim_stores', 'length', 'store_type', CAST(count(*) FILTER (WHERE length(store_type) > 30) AS BIGINT) FROM dim_stores
UNION ALL
SELECT 'dim_stores', 'length', 'manager', CAST(count(*) FILTER (WHERE length(manager) > 100) AS BIGINT) FROM dim_stores
UNION ALL
SELECT 'dim_products' AS table_name, 'pk' AS rule, 'product_id' AS column_name,
       CAST(count(*) - count(DISTINCT product_id) + count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products', 'not_null', 'product_name', CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_products', 'length', 'product_id', CAST(count(*) FILTER (WHERE length(product_id) > 10) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_products', 'length', 'product_name', CAST(count(*) FILTER (WHERE length(product_name) > 150) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_products', 'length', 'category', CAST(count(*) FILTER (WHERE length(category) > 60) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_products', 'length', 'subcategory', CAST(count(*) FILTER (WHERE length(subcategory) > 60) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_products', 'length', 'brand', CAST(count(*) FILTER (WHERE length(brand) > 60) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_products', 'length', 'supplier', CAST(count(*) FILTER (WHERE length(supplier) > 60) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_customers' AS table_name, 'pk' AS rule, 'customer_id' AS column_name,
       CAST(count(*) - count(DISTINCT customer_id) + count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'length', 'customer_id', CAST(count(*) FILTER (WHERE length(customer_id) > 10) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'length', 'first_name', CAST(count(*) FILTER (WHERE length(first_name) > 50) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'length', 'last_name', CAST(count(*) FILTER (WHERE length(last_name) > 50) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'length', 'email', CAST(count(*) FILTER (WHERE length(email) > 100) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'length', 'gender', CAST(count(*) FILTER (WHERE length(gender) > 10) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'length', 'city', CAST(count(*) FILTER (WHERE length(city) > 60) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'length', 'loyalty_tier', CAST(count(*) FILTER (WHERE length(loyalty_tier) > 20) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'fact_transactions' AS table_name, 'pk' AS rule, 'transaction_id' AS column_name,
       CAST(count(*) - count(DISTINCT transaction_id) + count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS violations FROM fact_transactions
UNION ALL
SELECT 'fact_transactions', 'not_null', 'date', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM fact_transactions
UNION ALL
SELECT 'fact_transactions', 'length', 'transaction_id', CAST(count(*) FILTER (WHERE length(transaction_id) > 15) AS BIGINT) FROM fact_transactions
UNION ALL
SELECT 'fact_transactions', 'length', 'store_id', CAST(count(*) FILTER (WHERE length(store_id) > 10) AS BIGINT) FROM fact_transactions
UNION ALL
SELECT 'fact_transactions', 'length', 'customer_id', CAST(count(*) FILTER (WHERE length(customer_id) > 10) AS BIGINT) FROM fact_transactions
UNION ALL
SELECT 'fact_transactions', 'length', 'product_id', CAST(count(*) FILTER (WHERE length(product_id) > 10) AS BIGINT) FROM fact_transactions
UNION ALL
SELECT 'fact_transactions', 'length', 'payment_method', CAST(count(*) FILTER (WHERE length(payment_method) > 30) AS BIGINT) FROM fact_transactions
UNION ALL
SELECT 'fact_transactions', 'length', 'channel', CAST(count(*) FILTER (WHERE length(channel) > 20) AS BIGINT) FROM fact_transactions
UNION ALL
SELECT 'fact_inventory' AS table_name, 'pk' AS rule, 'inventory_id' AS column_name,
       CAST(count(*) - count(DISTINCT inventory_id) + count(*) FILTER (WHERE inventory_id IS NULL) AS BIGINT) AS violations FROM fact_inventory
UNION ALL
SELECT 'fact_inventory', 'length', 'store_id', CAST(count(*) FILTER (WHERE length(store_id) > 10) AS BIGINT) FROM fact_inventory
UNION ALL
SELECT 'fact_inventory', 'length', 'product_id', CAST(count(*) FILTER (WHERE length(product_id) > 10) AS BIGINT) FROM fact_inventory
UNION ALL
SELECT 'fact_inventory', 'length', 'status', CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) FROM fact_inventory
UNION ALL
SELECT 'fact_reviews' AS table_name, 'pk' AS rule, 'review_id' AS column_name,
       CAST(count(*) - count(DISTINCT review_id) + count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS violations FROM fact_reviews
UNION ALL
SELECT 'fact_reviews', 'range', 'rating', CAST(count(*) FILTER (WHERE rating < 1 OR rating > 5) AS BIGINT) FROM fact_reviews
UNION ALL
SELECT 'fact_reviews', 'length', 'review_id', CAST(count(*) FILTER (WHERE length(review_id) > 10) AS BIGINT) FROM fact_reviews
UNION ALL
SELECT 'fact_reviews', 'length', 'transaction_id', CAST(count(*) FILTER (WHERE length(transaction_id) > 15) AS BIGINT) FROM fact_reviews
UNION ALL
SELECT 'fact_reviews', 'length', 'customer_id', CAST(count(*) FILTER (WHERE length(customer_id) > 10) AS BIGINT) FROM fact_reviews
UNION ALL
SELECT 'fact_reviews', 'length', 'product_id', CAST(count(*) FILTER (WHERE length(product_id) > 10) AS BIGINT) FROM fact_reviews
UNION ALL
SELECT 'fact_reviews', 'length', 'store_id', CAST(count(*) FILTER (WHERE length(store_id) > 10) AS BIGINT) FROM fact_reviews
UNION ALL
SELECT 'fact_reviews', 'length', 'sentiment', CAST(count(*) FILTER (WHERE length(sentiment) > 20) AS BIGINT) FROM fact_reviews
UNION ALL
SELECT 'fact_transactions', 'fk', 'store_id', CAST(count(*) AS BIGINT) FROM fact_transactions x
       WHERE x.store_id IS NOT NULL AND x.store_id NOT IN (SELECT store_id FROM dim_stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'fact_transactions', 'fk', 'product_id', CAST(count(*) AS BIGINT) FROM fact_transactions x
       WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'fact_transactions', 'fk', 'customer_id', CAST(count(*) AS BIGINT) FROM fact_transactions x
       WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'fact_inventory', 'fk', 'store_id', CAST(count(*) AS BIGINT) FROM fact_inventory x
       WHERE x.store_id IS NOT NULL AND x.store_id NOT IN (SELECT store_id FROM dim_stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'fact_inventory', 'fk', 'product_id', CAST(count(*) AS BIGINT) FROM fact_inventory x
       WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'fact_reviews', 'fk', 'store_id', CAST(count(*) AS BIGINT) FROM fact_reviews x
       WHERE x.store_id IS NOT NULL AND x.store_id NOT IN (SELECT store_id FROM dim_stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'fact_reviews', 'fk', 'product_id', CAST(count(*) AS BIGINT) FROM fact_reviews x
       WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'fact_reviews', 'fk', 'customer_id', CAST(count(*) AS BIGINT) FROM fact_reviews x
       WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'fact_reviews', 'fk', 'transaction_id', CAST(count(*) AS BIGINT) FROM fact_reviews x
       WHERE x.transaction_id IS NOT NULL AND x.transaction_id NOT IN (SELECT transaction_id FROM fact_transactions WHERE transaction_id IS NOT NULL)
