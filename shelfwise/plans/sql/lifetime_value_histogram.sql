WITH lines AS (SELECT DISTINCT * FROM fact_transactions),
b AS (SELECT CAST(sum(total_revenue) * 100 AS HUGEINT) AS m
      FROM lines WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000' GROUP BY customer_id),
w AS (SELECT min(m) AS lo, max(m) AS hi, (max(m) - min(m))::DOUBLE / 1000 AS width FROM b),
c AS (SELECT CAST(CASE WHEN b.m IS NULL OR w.hi = w.lo THEN 1
                       ELSE least((b.m - w.lo) * 10 // (w.hi - w.lo) + 1, 10) END AS INTEGER) AS band,
             count(*) AS customers
      FROM b, w GROUP BY 1),
bands AS (SELECT CAST(range AS INTEGER) AS band FROM range(1, 11))
SELECT bands.band, w.lo::DOUBLE / 100 + (bands.band - 1) * w.width AS lower, w.lo::DOUBLE / 100 + bands.band * w.width AS upper,
       CAST(coalesce(c.customers, 0) AS BIGINT) AS customers
FROM bands CROSS JOIN w LEFT JOIN c ON bands.band = c.band
