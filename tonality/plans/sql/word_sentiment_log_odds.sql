-- Smoothed log odds of every word between the classes: clean, lowercase, split at spaces,
-- drop empties and stop words, split at whitespace runs.
WITH base AS (
  SELECT CASE sentiment WHEN 2 THEN 'Positive' WHEN 1 THEN 'Negative' END AS class_name, title, body
  FROM reviews
  WHERE sentiment IN (1, 2) AND title IS NOT NULL AND body IS NOT NULL
),
tokens AS (
  SELECT class_name,
         unnest(list_concat(
           string_split(lower(regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
           string_split(lower(regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '))) AS token
  FROM base
),
kept AS (
  SELECT class_name, token FROM tokens
  WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words)
),
words AS (
  SELECT class_name, unnest(regexp_split_to_array(token, '[ \t\n\x0B\f\r]+')) AS word FROM kept
),
counts AS (
  SELECT word, count(*) FILTER (class_name = 'Positive') AS n_positive, count(*) FILTER (class_name = 'Negative') AS n_negative
  FROM words WHERE word <> '' GROUP BY word
),
totals AS (
  SELECT sum(n_positive) + count(*) AS positive, sum(n_negative) + count(*) AS negative FROM counts
)
SELECT word, n_positive, n_negative,
       ln((n_positive + 1) / positive) - ln((n_negative + 1) / negative) AS log_odds
FROM counts, totals
