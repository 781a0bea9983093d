-- Split of every distinct complete review: md5('42:' || id), first 8 hex digits, modulo 100.
SELECT review_id, b::INTEGER AS bucket,
       CASE WHEN b < 60 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split
FROM (
  SELECT DISTINCT review_id, (('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::UBIGINT % 100) AS b
  FROM reviews WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
)
