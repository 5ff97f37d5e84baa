WITH reviews AS (SELECT DISTINCT * FROM fact_reviews), a AS (SELECT s.region,
             count(*) FILTER (WHERE r.sentiment = 'Positive') AS positive,
             count(*) FILTER (WHERE r.sentiment = 'Neutral') AS neutral,
             count(*) FILTER (WHERE r.sentiment = 'Negative') AS negative,
             count(*) FILTER (WHERE r.sentiment NOT IN ('Positive', 'Neutral', 'Negative')) AS other
      FROM reviews r JOIN dim_stores s ON r.store_id = s.store_id WHERE r.sentiment IS NOT NULL GROUP BY s.region),
t AS (SELECT *, (positive + neutral + negative + other)::DOUBLE AS total FROM a)
SELECT region, CAST(positive AS BIGINT) AS positive, CAST(neutral AS BIGINT) AS neutral,
       CAST(negative AS BIGINT) AS negative, CAST(other AS BIGINT) AS other,
       positive::DOUBLE / NULLIF(total, 0) * 100 AS positive_pct, neutral::DOUBLE / NULLIF(total, 0) * 100 AS neutral_pct,
       negative::DOUBLE / NULLIF(total, 0) * 100 AS negative_pct, other::DOUBLE / NULLIF(total, 0) * 100 AS other_pct
FROM t
