-- Every run of two to five words, counted; then the frequent ones whose words attract each other.
WITH fields AS (
  SELECT unnest([title, body]) AS field
  FROM reviews
  WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
),
texts AS (
  SELECT list_filter(
           regexp_split_to_array(lower(regexp_replace(field, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+'),
           lambda w: w <> '') AS words
  FROM fields
),
single AS (SELECT word, count(*) AS c FROM (SELECT unnest(words) AS word FROM texts) GROUP BY word),
total AS (SELECT sum(c) AS w FROM single),
runs AS (
  SELECT k AS n_words, unnest(list_transform(range(1, len(words) - k + 2), lambda i: array_to_string(words[i:i + k - 1], ' '))) AS phrase
  FROM texts, (SELECT unnest([2, 3, 4, 5]) AS k)
  WHERE len(words) >= k
),
frequent AS (
  SELECT phrase, n_words, count(*) AS n
  FROM runs GROUP BY phrase, n_words
  HAVING count(*) >= 5 AND count(*) >= (SELECT w FROM total) / 20000
),
parts AS (SELECT phrase, n_words, n, unnest(string_split(phrase, ' ')) AS word FROM frequent)
SELECT phrase, n_words::INTEGER AS n_words, n, ln(n / any_value(w)) - sum(ln(c / w)) AS association
FROM parts JOIN single USING (word), total
GROUP BY phrase, n_words, n
HAVING ln(n / any_value(w)) - sum(ln(c / w)) > 0
