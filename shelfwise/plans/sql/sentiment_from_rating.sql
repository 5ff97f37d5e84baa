WITH reviews AS (SELECT DISTINCT * FROM fact_reviews), d AS (SELECT review_id, rating, sentiment AS stored_sentiment,
             CASE WHEN rating IN (4, 5) THEN 'Positive' WHEN rating = 3 THEN 'Neutral'
                  WHEN rating IN (1, 2) THEN 'Negative' END AS derived FROM reviews)
SELECT review_id, rating, stored_sentiment, derived, stored_sentiment = derived AS agrees FROM d
