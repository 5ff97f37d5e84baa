WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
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
      FROM f, e),
rfm AS (SELECT customer_id, recency, frequency, monetary, R, F, M, CAST(R + F + M AS INTEGER) AS RFM,
       CASE WHEN R + F + M >= 13 THEN 'Champions' WHEN R + F + M >= 10 THEN 'Loyal Customers'
            WHEN R + F + M >= 7 THEN 'Potential Loyalists' WHEN R + F + M >= 5 THEN 'At Risk'
            ELSE 'Hibernating' END AS segment
FROM s),
j AS (SELECT s.region, p.category, c.loyalty_tier, r.segment, l.total_revenue
      FROM lines l JOIN dim_stores s ON l.store_id = s.store_id JOIN dim_products p ON l.product_id = p.product_id
      JOIN dim_customers c ON l.customer_id = c.customer_id LEFT JOIN rfm r ON l.customer_id = r.customer_id),
tot AS (SELECT sum(total_revenue) AS rev, count(total_revenue) AS n FROM j),
u AS (SELECT 'region' AS factor, region AS value, total_revenue FROM j
      UNION ALL SELECT 'category', category, total_revenue FROM j
      UNION ALL SELECT 'loyalty_tier', loyalty_tier, total_revenue FROM j
      UNION ALL SELECT 'segment', segment, total_revenue FROM j),
v AS (SELECT factor, value, count(*) AS lines, sum(total_revenue) AS rev, count(total_revenue) AS n
      FROM u WHERE value IS NOT NULL GROUP BY factor, value),
o AS (SELECT v.factor, v.value, CAST(v.lines AS BIGINT) AS lines, v.rev::DOUBLE / NULLIF(v.n::DOUBLE, 0) AS mean_with,
             (tot.rev - coalesce(v.rev, 0))::DOUBLE / NULLIF((tot.n - v.n)::DOUBLE, 0) AS mean_without
      FROM v, tot)
SELECT factor, value, lines, mean_with, mean_without, mean_with - mean_without AS effect,
       CAST(rank() OVER (ORDER BY mean_with - mean_without DESC NULLS LAST) AS INTEGER) AS rank
FROM o
