WITH lines AS (SELECT DISTINCT * FROM fact_transactions)
SELECT l.transaction_id, l.date, l.store_id, l.customer_id, l.product_id, l.quantity, l.total_revenue,
       l.gross_profit, s.region, s.store_type, s.city AS store_city, p.category, p.subcategory, p.brand,
       p.unit_price AS list_price, c.loyalty_tier
FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
JOIN dim_products p ON l.product_id = p.product_id
JOIN dim_customers c ON l.customer_id = c.customer_id
