WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
d AS (SELECT date, sum(total_revenue)::DOUBLE AS revenue FROM lines GROUP BY date),
w AS (SELECT date, revenue, avg(revenue) OVER fr AS expected, stddev_samp(revenue) OVER fr AS sd,
             count(revenue) OVER fr AS n
      FROM d WINDOW fr AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN n >= 2 AND sd <> 0 THEN (revenue - expected) / sd END AS z FROM w)
SELECT date, revenue, expected, z,
       CASE WHEN n >= 1 AND expected <> 0 THEN (revenue - expected) / expected * 100 END AS pct_vs_expected,
       coalesce(abs(z) > 2.3, false) AS is_anomaly
FROM z
