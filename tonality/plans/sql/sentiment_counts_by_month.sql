-- Complete reviews per UTC posting month and class name.
SELECT date_trunc('month', posted_at) AS month,
       CASE WHEN sentiment = 2 THEN 'Positive' WHEN sentiment = 1 THEN 'Negative' END AS class_name,
       count(*) AS n_reviews
FROM reviews
WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
GROUP BY 1, 2
