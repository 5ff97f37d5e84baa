WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
y AS (SELECT year(date) AS yr, sum(total_revenue)::DOUBLE AS revenue, sum(gross_profit)::DOUBLE AS profit,
             count(*)::DOUBLE AS lines, count(DISTINCT customer_id)::DOUBLE AS customers,
             count(total_revenue)::DOUBLE AS rn
      FROM lines WHERE date >= DATE '2023-01-01' AND date < DATE '2025-01-01' GROUP BY 1),
o AS (SELECT max(CASE WHEN yr = 2024 THEN revenue END) AS rc, max(CASE WHEN yr = 2023 THEN revenue END) AS rp,
             max(CASE WHEN yr = 2024 THEN profit END) AS pc, max(CASE WHEN yr = 2023 THEN profit END) AS pp,
             max(CASE WHEN yr = 2024 THEN lines END) AS lc, max(CASE WHEN yr = 2023 THEN lines END) AS lp,
             max(CASE WHEN yr = 2024 THEN customers END) AS cc,
             max(CASE WHEN yr = 2024 THEN rn END) AS nc, max(CASE WHEN yr = 2023 THEN rn END) AS np
      FROM y),
k AS (SELECT *, pc / NULLIF(rc, 0) * 100 AS mc, pp / NULLIF(rp, 0) * 100 AS mp,
             rc / NULLIF(nc, 0) AS ac, rp / NULLIF(np, 0) AS ap FROM o)
SELECT 'Total Revenue' AS kpi, rc AS value, rp AS prior_value, (rc - rp) / NULLIF(rp, 0) * 100 AS change_pct FROM k
UNION ALL SELECT 'Gross Profit', pc, pp, (pc - pp) / NULLIF(pp, 0) * 100 FROM k
UNION ALL SELECT 'GP Margin', mc, mp, CAST(NULL AS DOUBLE) FROM k
UNION ALL SELECT 'Transactions', lc, lp, (lc - lp) / NULLIF(lp, 0) * 100 FROM k
UNION ALL SELECT 'Active Customers', cc, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM k
UNION ALL SELECT 'Avg Order Value', ac, ap, (ac - ap) / NULLIF(ap, 0) * 100 FROM k
