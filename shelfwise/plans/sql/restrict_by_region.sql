WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
g AS (SELECT DISTINCT region FROM user_region_map WHERE lower(email) = lower('LEAD.NORTH@example.com'))
SELECT l.transaction_id, l.date, l.store_id, s.region, l.total_revenue
FROM lines l JOIN dim_stores s ON l.store_id = s.store_id
WHERE s.region IN (SELECT region FROM g)
