WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
b AS (SELECT customer_id, date, product_id, count(*) AS n FROM lines
      WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000' AND product_id IS NOT NULL
      GROUP BY customer_id, date, product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(sum(x.n * y.n) AS BIGINT) AS co_purchase_count
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.date = y.date AND x.product_id < y.product_id
GROUP BY 1, 2
ORDER BY co_purchase_count DESC, product_a, product_b
LIMIT 20
