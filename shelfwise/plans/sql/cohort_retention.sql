WITH lines AS (SELECT DISTINCT * FROM fact_transactions WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000'),
m AS (SELECT customer_id, CAST(date_trunc('month', date) AS DATE) AS month, total_revenue,
             CAST(date_trunc('month', min(date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
      FROM lines),
size AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM m GROUP BY cohort_month),
grid AS (SELECT *, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS months_since FROM size)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT m.customer_id) AS BIGINT) AS active_customers,
       count(DISTINCT m.customer_id) / g.cohort_size::DOUBLE AS retention,
       CAST(coalesce(sum(m.total_revenue), 0) AS DECIMAL(22,2)) AS revenue
FROM grid g LEFT JOIN m ON m.cohort_month = g.cohort_month AND date_diff('month', m.cohort_month, m.month) = g.months_since
GROUP BY g.cohort_month, g.months_since, g.cohort_size
