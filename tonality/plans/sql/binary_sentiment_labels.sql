-- Binary training label: 1.0 for code 2, 0.0 otherwise (null included).
SELECT review_id, sentiment, CASE WHEN sentiment = 2 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM reviews
