WITH reviews AS (SELECT DISTINCT * FROM fact_reviews), a AS (SELECT s.region, avg(r.rating::DOUBLE) AS avg_rating
      FROM reviews r JOIN dim_stores s ON r.store_id = s.store_id WHERE r.rating IS NOT NULL GROUP BY s.region)
SELECT region, avg_rating, avg(avg_rating) OVER () AS overall FROM a ORDER BY avg_rating, region
