-- Class name of every review's sentiment code.
SELECT review_id, sentiment,
       CASE WHEN sentiment = 2 THEN 'Positive' WHEN sentiment = 1 THEN 'Negative' END AS class_name
FROM reviews
