-- Per product counts of complete reviews by class and the positive share.
WITH c AS (
  SELECT product_id, count(*) AS n_reviews,
         count(*) FILTER (WHERE sentiment = 2) AS n_positive,
         count(*) FILTER (WHERE sentiment = 1) AS n_negative
  FROM reviews
  WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
  GROUP BY product_id
)
SELECT product_id, n_reviews, n_positive, n_negative, n_reviews - n_positive - n_negative AS n_other,
       CASE WHEN n_positive + n_negative = 0 THEN NULL
            ELSE n_positive::DOUBLE / (n_positive + n_negative) END AS positive_share
FROM c
