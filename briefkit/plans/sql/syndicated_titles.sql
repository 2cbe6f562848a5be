-- Normalised titles under two or more URL keys.
WITH t AS (
  SELECT lower(regexp_replace(regexp_replace(title, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_norm,
         split_part(url, '?', 1) AS url_key, CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host, published_at
  FROM articles
)
SELECT title_norm, count(DISTINCT url_key) AS keys, count(DISTINCT host) AS hosts, min(published_at) AS first_published
FROM t WHERE title_norm IS NOT NULL AND title_norm <> '' AND title_norm <> '[removed]'
GROUP BY title_norm HAVING count(DISTINCT url_key) >= 2
