WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
t AS (SELECT customer_id, max(date) AS last_purchase, count(*) AS n, sum(total_revenue) AS revenue,
             count(total_revenue) AS rn, CAST(sum(total_revenue) * 100 AS HUGEINT) AS cents
      FROM lines GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.loyalty_tier, c.age, c.gender,
       t.last_purchase AS last_purchase_date,
       CAST(date_diff('day', t.last_purchase, DATE '2024-12-31') AS INTEGER) AS recency_days,
       CAST(coalesce(t.n, 0) AS BIGINT) AS frequency, CAST(t.revenue AS DECIMAL(22,2)) AS monetary_value,
       CAST(CASE WHEN t.rn > 0 THEN CAST((CASE WHEN t.cents < 0 THEN -1 ELSE 1 END)
                 * ((abs(t.cents) * 2 + t.rn) // (2 * t.rn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2))
         AS avg_order_value
FROM dim_customers c LEFT JOIN t ON c.customer_id = t.customer_id
