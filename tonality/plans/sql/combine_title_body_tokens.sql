-- Kept title and body tokens of each complete review joined by single spaces.
WITH stops AS (SELECT list(word) AS sw FROM stop_words)
SELECT review_id,
       CASE WHEN sentiment = 2 THEN 'Positive' WHEN sentiment = 1 THEN 'Negative' END AS class_name,
       array_to_string(list_concat(
         list_filter(string_split(lower(regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
                     lambda t: t <> '' AND NOT list_contains(sw, t)),
         list_filter(string_split(lower(regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '),
                     lambda t: t <> '' AND NOT list_contains(sw, t))), ' ') AS combined
FROM reviews, stops
WHERE sentiment IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
