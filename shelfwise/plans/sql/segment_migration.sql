WITH bought AS (SELECT customer_id, date_trunc('quarter', date)::DATE AS quarter, max(date) AS last, count(*) AS lines,
                       coalesce(sum(total_revenue), 0) AS revenue
                FROM (SELECT DISTINCT transaction_id, date, customer_id, total_revenue FROM fact_transactions)
                WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000' GROUP BY ALL),
quarters AS (SELECT unnest(generate_series(min(quarter), max(quarter), INTERVAL 3 MONTH))::DATE AS q FROM bought),
b AS (SELECT q, customer_id, date_diff('day', max(last), last_day((q + INTERVAL 2 MONTH)::DATE)) AS recency, sum(lines) AS frequency,
             sum(revenue) AS monetary, coalesce(sum(revenue) FILTER (quarter = q), 0) AS revenue
      FROM quarters JOIN bought ON quarter <= q GROUP BY q, customer_id),
f AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY frequency, customer_id) AS frank FROM b),
e AS (SELECT q, quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS me,
             quantile_cont(frank::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS fe FROM f GROUP BY q),
s AS (SELECT f.*, 7 - len(list_filter(re, lambda x: x < recency)) + len(list_filter(fe, lambda x: x < frank))
                    + len(list_filter(me, lambda x: x < monetary::DOUBLE)) AS total FROM f JOIN e USING (q)),
g AS (SELECT *, CASE WHEN total >= 13 THEN 'Champions' WHEN total >= 10 THEN 'Loyal Customers' WHEN total >= 7 THEN 'Potential Loyalists'
                     WHEN total >= 5 THEN 'At Risk' ELSE 'Hibernating' END AS segment FROM s),
m AS (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY q) AS from_segment FROM g)
SELECT last_day((q + INTERVAL 2 MONTH)::DATE) AS quarter_end, from_segment, segment AS to_segment, count(*) AS customers,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM m GROUP BY ALL
