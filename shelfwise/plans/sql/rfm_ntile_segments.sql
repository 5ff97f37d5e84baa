WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
b AS (SELECT customer_id, CAST(date_diff('day', max(date), DATE '2024-12-31') AS INTEGER) AS recency,
             CAST(count(*) AS BIGINT) AS frequency, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS monetary
      FROM lines WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000' GROUP BY customer_id),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
      FROM b)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
       CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
            WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
            WHEN r_score + f_score + m_score >= 7 THEN 'Potential Loyalists'
            WHEN r_score >= 4 AND f_score + m_score <= 4 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score + m_score >= 8 THEN 'At Risk'
            ELSE 'Hibernating' END AS segment
FROM s
ORDER BY rfm_total DESC, customer_id
