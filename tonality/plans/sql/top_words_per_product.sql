-- The ten most frequent words of each product's complete reviews.
WITH tokens AS (
  SELECT product_id,
         unnest(list_concat(
           string_split(lower(regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
           string_split(lower(regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '))) AS token
  FROM reviews
  WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
),
kept AS (SELECT product_id, token FROM tokens WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words)),
words AS (SELECT product_id, unnest(regexp_split_to_array(token, '[ \t\n\x0B\f\r]+')) AS word FROM kept),
counts AS (SELECT product_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY product_id, word)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts
QUALIFY rank <= 10
