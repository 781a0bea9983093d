-- Tokens without stop words, order and repeats kept.
WITH stops AS (SELECT list(word) AS sw FROM stop_words)
SELECT review_id,
       list_filter(string_split(lower(regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
                   lambda t: t <> '' AND NOT list_contains(sw, t)) AS title_kept,
       list_filter(string_split(lower(regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
                   lambda t: t <> '' AND NOT list_contains(sw, t)) AS body_kept
FROM reviews, stops
