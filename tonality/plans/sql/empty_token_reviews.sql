-- Complete reviews with no word left after cleaning and stop-word removal.
WITH stops AS (SELECT list(word) AS sw FROM stop_words),
kept AS (
  SELECT review_id, sentiment, title, body,
         list_concat(
           list_filter(string_split(lower(regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
                       lambda t: t <> '' AND NOT list_contains(sw, t)),
           list_filter(string_split(lower(regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
                       lambda t: t <> '' AND NOT list_contains(sw, t))) AS toks
  FROM reviews, stops
  WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
)
SELECT review_id, sentiment, title, body FROM kept
WHERE len(list_filter(flatten(list_transform(toks, lambda t: regexp_split_to_array(t, '[ \t\n\x0B\f\r]+'))), lambda x: x <> '')) = 0
