-- Complete reviews of the Negative class.
SELECT review_id, title, body
FROM reviews
WHERE sentiment = 1 AND title IS NOT NULL AND body IS NOT NULL
