WITH reviews AS (SELECT DISTINCT * FROM fact_reviews), lines AS (SELECT DISTINCT * FROM fact_transactions),
a AS (SELECT s.store_name, s.region,
             count(*) FILTER (WHERE r.sentiment = 'Positive') AS positive,
             count(*) FILTER (WHERE r.sentiment = 'Neutral') AS neutral,
             count(*) FILTER (WHERE r.sentiment = 'Negative') AS negative,
             sum(r.rating) AS rs, count(r.rating) AS rn, sum(l.total_revenue) AS reviewed_revenue, count(*) AS reviews
      FROM reviews r JOIN lines l ON r.transaction_id = l.transaction_id JOIN dim_stores s ON r.store_id = s.store_id
      GROUP BY s.store_name, s.region)
SELECT store_name, region, CAST(positive AS BIGINT) AS positive, CAST(neutral AS BIGINT) AS neutral,
       CAST(negative AS BIGINT) AS negative,
       CAST(CASE WHEN rn > 0 THEN CAST((CASE WHEN rs < 0 THEN -1 ELSE 1 END) * ((abs(rs) * 200 + rn) // (2 * rn))
                 AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_rating,
       CAST(reviewed_revenue AS DECIMAL(22,2)) AS reviewed_revenue,
       CAST(CAST((positive * 2000 + reviews) // (2 * reviews) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS positive_rate_pct
FROM a ORDER BY positive_rate_pct DESC, store_name, region
