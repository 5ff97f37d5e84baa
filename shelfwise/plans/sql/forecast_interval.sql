WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, sum(total_revenue)::DOUBLE AS y
      FROM lines GROUP BY 1),
s AS (SELECT month_start, y, CAST(row_number() OVER (ORDER BY month_start) - 1 AS DOUBLE) AS x FROM m),
a AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy, count(*) AS n, avg(x) AS xbar, max(month_start) AS last FROM s),
f AS (SELECT a.*, k, CAST(n - 1 + k AS DOUBLE) AS xf, sqrt((syy - sxy * sxy / sxx) / (n - 2)) AS sd
      FROM a, range(1, 4) r(k))
SELECT CAST(last + to_months(CAST(k AS INTEGER)) AS DATE) AS month_start, a + b * xf AS forecast,
       a + b * xf - 1.959963984540054 * sd * sqrt(1 + 1 / n + (xf - xbar) * (xf - xbar) / sxx) AS lower,
       a + b * xf + 1.959963984540054 * sd * sqrt(1 + 1 / n + (xf - xbar) * (xf - xbar) / sxx) AS upper
FROM f
