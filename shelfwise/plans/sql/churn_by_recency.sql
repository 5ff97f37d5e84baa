WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
t AS (SELECT customer_id, max(date) AS last_purchase, count(*) AS n, sum(total_revenue) AS revenue
      FROM lines GROUP BY customer_id),
d AS (SELECT *, CAST(date_diff('day', last_purchase, DATE '2024-12-31') AS INTEGER) AS days_inactive FROM t)
SELECT d.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.loyalty_tier,
       d.last_purchase, d.days_inactive, CAST(d.n AS BIGINT) AS lifetime_orders,
       CAST(d.revenue AS DECIMAL(22,2)) AS lifetime_value,
       CASE WHEN d.days_inactive > 180 THEN 'High Risk' WHEN d.days_inactive > 90 THEN 'Medium Risk'
            ELSE 'Active' END AS churn_risk
FROM d JOIN dim_customers c ON d.customer_id = c.customer_id
WHERE d.days_inactive > 60
ORDER BY d.days_inactive DESC, d.customer_id
