-- Pairs of vocabulary words one slip apart, by their edit distance with swaps.
WITH tokens AS (
  SELECT unnest(list_concat(
           string_split(lower(regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
           string_split(lower(regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '))) AS token
  FROM reviews
  WHERE sentiment IN (1, 2) AND title IS NOT NULL AND body IS NOT NULL
),
words AS (
  SELECT unnest(regexp_split_to_array(token, '[ \t\n\x0B\f\r]+')) AS word
  FROM tokens
  WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words)
),
vocabulary AS (
  SELECT word, count(*) AS n FROM words WHERE regexp_full_match(word, '[a-z]{5,}') GROUP BY word
)
SELECT a.word, b.word AS variant, a.n AS n_word, b.n AS n_variant
FROM vocabulary a JOIN vocabulary b
  ON abs(length(a.word) - length(b.word)) <= 1 AND (a.n > b.n OR (a.n = b.n AND a.word < b.word))
WHERE damerau_levenshtein(a.word, b.word) = 1
