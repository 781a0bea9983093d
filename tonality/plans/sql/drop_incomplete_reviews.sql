-- Reviews with sentiment, title and body all present.
SELECT review_id, product_id, user_id, sentiment, title, body, posted_at, ingested_at
FROM reviews
WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
