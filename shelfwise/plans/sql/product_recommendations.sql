WITH owned AS (SELECT DISTINCT customer_id, product_id FROM fact_transactions SEMI JOIN dim_products USING (product_id)
               WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000'),
buyers AS (SELECT product_id, count(*) AS n FROM owned GROUP BY product_id),
alike AS (SELECT a.product_id AS a, b.product_id AS b, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS similarity
          FROM owned a JOIN owned b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
          JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id GROUP BY a.product_id, b.product_id),
scored AS (SELECT customer_id, b AS product_id, round(sum(similarity), 9) AS score FROM owned JOIN alike ON product_id = a
           GROUP BY customer_id, b),
fresh AS (SELECT * FROM scored ANTI JOIN owned USING (customer_id, product_id) WHERE score > 0)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM fresh QUALIFY rank <= 5
