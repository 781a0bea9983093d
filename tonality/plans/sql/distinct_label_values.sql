-- Distinct binary labels present in each hash split.
SELECT DISTINCT CASE WHEN b < 60 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split,
       CASE WHEN sentiment = 2 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM (
  SELECT sentiment, (('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::UBIGINT % 100) AS b
  FROM reviews WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
)
