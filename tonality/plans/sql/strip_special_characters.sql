-- Titles and bodies without characters other than ASCII letters, digits and whitespace.
SELECT review_id,
       regexp_replace(title, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g') AS title_clean,
       regexp_replace(body, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g') AS body_clean
FROM reviews
