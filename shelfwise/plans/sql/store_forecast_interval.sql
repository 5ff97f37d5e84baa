WITH lines AS (SELECT DISTINCT * FROM fact_transactions WHERE store_id IS NOT NULL),
m AS (SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month_start, coalesce(sum(total_revenue)::DOUBLE, 0) AS y
      FROM lines GROUP BY 1, 2),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY month_start) - 1 AS DOUBLE) AS x FROM m),
a AS (SELECT store_id, count(*) AS n, avg(x) AS xbar, avg(y) AS ybar, max(month_start) AS last FROM s GROUP BY store_id),
b AS (SELECT a.*, sxx, sxy / nullif(sxx, 0) AS slope
      FROM a JOIN (SELECT s.store_id, sum((x - xbar) * (x - xbar)) AS sxx, sum((x - xbar) * (y - ybar)) AS sxy
                   FROM s JOIN a USING (store_id) GROUP BY s.store_id) USING (store_id)),
r AS (SELECT b.*, sd FROM b JOIN (
        SELECT s.store_id, CASE WHEN n > 2 THEN sqrt(sum(power(y - ybar - slope * (x - xbar), 2)) / (n - 2)) END AS sd
        FROM s JOIN b USING (store_id) GROUP BY s.store_id, n) USING (store_id)),
f AS (SELECT r.*, k, ybar + slope * (n - 1 + k - xbar) AS forecast,
             1.959963984540054 * sd * sqrt(1 + 1 / n + power(n - 1 + k - xbar, 2) / nullif(sxx, 0)) AS half
      FROM r, range(1, 4) months(k))
SELECT store_id, CAST(last + to_months(CAST(k AS INTEGER)) AS DATE) AS month_start, forecast,
       forecast - half AS lower, forecast + half AS upper
FROM f
