-- Rows of the model table per hash split, plus the whole table.
WITH m AS (
  SELECT CASE WHEN b < 60 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split
  FROM (
    SELECT (('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::UBIGINT % 100) AS b
    FROM reviews WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
  )
),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) t(split))
SELECT n.split, (SELECT count(*) FROM m WHERE m.split = n.split) AS n_rows FROM names n
UNION ALL
SELECT 'all', count(*) FROM m
