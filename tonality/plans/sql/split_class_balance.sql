-- Model-table rows per hash split and class name.
SELECT CASE WHEN b < 60 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split,
       CASE WHEN sentiment = 2 THEN 'Positive' WHEN sentiment = 1 THEN 'Negative' END AS class_name,
       count(*) AS n_rows
FROM (
  SELECT sentiment, (('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::UBIGINT % 100) AS b
  FROM reviews WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
)
GROUP BY 1, 2
