-- One row per word occurrence of a Positive or Negative review, with its 0-based position.
WITH stops AS (SELECT list(word) AS sw FROM stop_words),
kept AS (
  SELECT review_id,
         CASE WHEN sentiment = 2 THEN 'Positive' WHEN sentiment = 1 THEN 'Negative' END AS class_name,
         list_concat(
           list_filter(string_split(lower(regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
                       lambda t: t <> '' AND NOT list_contains(sw, t)),
           list_filter(string_split(lower(regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
                       lambda t: t <> '' AND NOT list_contains(sw, t))) AS toks
  FROM reviews, stops
  WHERE sentiment IN (1, 2) AND title IS NOT NULL AND body IS NOT NULL
),
w AS (
  SELECT review_id, class_name,
         list_filter(flatten(list_transform(toks, lambda t: regexp_split_to_array(t, '[ \t\n\x0B\f\r]+'))), lambda x: x <> '') AS words
  FROM kept
)
SELECT review_id, class_name, CAST(unnest(range(len(words))) AS INTEGER) AS pos, unnest(words) AS word
FROM w
