-- Each class's vocabulary ranked by count descending, then word.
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
kept AS (SELECT class_name, token FROM tokens WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words)),
words AS (SELECT class_name, unnest(regexp_split_to_array(token, '[ \t\n\x0B\f\r]+')) AS word FROM kept),
counts AS (SELECT class_name, word, count(*) AS n FROM words WHERE word <> '' GROUP BY class_name, word)
SELECT class_name, row_number() OVER (PARTITION BY class_name ORDER BY n DESC, word) AS rank, word, n
FROM counts
