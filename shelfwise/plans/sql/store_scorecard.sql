WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
a AS (SELECT store_id, sum(total_revenue) AS total_revenue, sum(gross_profit) AS total_profit,
             count(DISTINCT customer_id) AS unique_customers, count(*) AS total_transactions
      FROM lines GROUP BY store_id),
b AS (SELECT s.*, a.total_revenue, a.total_profit, a.unique_customers, a.total_transactions,
             CAST(a.total_revenue * 100 AS HUGEINT) AS n, CAST(s.monthly_rent * 100 AS HUGEINT) AS rent
      FROM dim_stores s LEFT JOIN a ON s.store_id = a.store_id)
SELECT store_id, store_name, region, store_type, num_employees, monthly_rent,
       CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue, CAST(total_profit AS DECIMAL(22,2)) AS total_profit,
       CAST(coalesce(unique_customers, 0) AS BIGINT) AS unique_customers,
       CAST(coalesce(total_transactions, 0) AS BIGINT) AS total_transactions,
       CAST(CASE WHEN num_employees = 0 THEN NULL
                 ELSE CAST((CASE WHEN (n < 0) <> (num_employees < 0) THEN -1 ELSE 1 END)
                      * ((abs(n) * 2 + abs(num_employees) * 100) // (200 * abs(num_employees))) AS DECIMAL(38,0))
            END AS DECIMAL(22,0)) AS revenue_per_employee,
       CAST(CASE WHEN rent = 0 THEN NULL
                 ELSE CAST((CASE WHEN (n < 0) <> (rent < 0) THEN -1 ELSE 1 END)
                      * ((abs(n) * 200 + abs(rent)) // (2 * abs(rent))) AS DECIMAL(38,0)) * 0.01
            END AS DECIMAL(22,2)) AS revenue_to_rent_ratio
FROM b
