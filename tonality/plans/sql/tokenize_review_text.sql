-- Cleaned, lowercased text split at single spaces, empty strings dropped.
SELECT review_id,
       list_filter(string_split(lower(regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '), lambda t: t <> '') AS title_tokens,
       list_filter(string_split(lower(regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g')), ' '), lambda t: t <> '') AS body_tokens
FROM reviews
