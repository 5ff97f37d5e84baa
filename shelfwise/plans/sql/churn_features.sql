WITH rfm AS (WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
b AS (SELECT customer_id,
             CAST(date_diff('day', max(date), (SELECT max(date) FROM lines)) AS INTEGER) AS recency,
             CAST(count(*) AS BIGINT) AS frequency, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS monetary
      FROM lines WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000' GROUP BY customer_id),
f AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS frank FROM b),
e AS (SELECT quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS me,
             quantile_cont(frank::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS fe FROM f),
s AS (SELECT f.customer_id, f.recency, f.frequency, f.monetary,
             CAST(6 - (1 + (e.re[1] < f.recency)::INT + (e.re[2] < f.recency)::INT + (e.re[3] < f.recency)::INT
                         + (e.re[4] < f.recency)::INT) AS INTEGER) AS R,
             CAST(1 + (e.fe[1] < f.frank)::INT + (e.fe[2] < f.frank)::INT + (e.fe[3] < f.frank)::INT
                    + (e.fe[4] < f.frank)::INT AS INTEGER) AS F,
             CAST(1 + (e.me[1] < f.monetary::DOUBLE)::INT + (e.me[2] < f.monetary::DOUBLE)::INT
                    + (e.me[3] < f.monetary::DOUBLE)::INT + (e.me[4] < f.monetary::DOUBLE)::INT AS INTEGER) AS M
      FROM f, e)
SELECT customer_id, recency, frequency, monetary, R, F, M, CAST(R + F + M AS INTEGER) AS RFM,
       CASE WHEN R + F + M >= 13 THEN 'Champions' WHEN R + F + M >= 10 THEN 'Loyal Customers'
            WHEN R + F + M >= 7 THEN 'Potential Loyalists' WHEN R + F + M >= 5 THEN 'At Risk'
            ELSE 'Hibernating' END AS segment
FROM s)
SELECT r.customer_id, CAST(r.recency > 90 AS INTEGER) AS label, r.recency, r.frequency, r.monetary, r.R, r.F, r.M,
       r.RFM, CAST(coalesce(c.age, 35) AS INTEGER) AS age,
       CAST(CASE c.loyalty_tier WHEN 'Gold' THEN 4 WHEN 'Silver' THEN 3 WHEN 'Bronze' THEN 2 ELSE 1 END AS INTEGER)
         AS tier_score,
       CAST(CASE WHEN c.email_opt_in THEN 1 ELSE 0 END AS INTEGER) AS email_opt
FROM rfm r JOIN dim_customers c ON r.customer_id = c.customer_id
