-- Complete review texts appearing under several review_ids, with the hash splits they fall in.
WITH r AS (
  SELECT sha256(title || chr(31) || body) AS text_key, review_id,
         CASE WHEN b < 60 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split
  FROM (
    SELECT title, body, review_id, (('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::UBIGINT % 100) AS b
    FROM reviews WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
  )
),
g AS (
  SELECT text_key, count(DISTINCT review_id) AS n_review_ids, count(*) AS n_rows,
         list_sort(list(DISTINCT split)) AS splits
  FROM r GROUP BY text_key
)
SELECT text_key, n_review_ids, n_rows, splits, len(splits) > 1 AS crosses_splits FROM g WHERE n_review_ids >= 2
