-- Newest article per URL key.
SELECT split_part(url, '?', 1) AS url_key, article_id, url, published_at FROM articles
QUALIFY row_number() OVER (PARTITION BY split_part(url, '?', 1) ORDER BY published_at DESC, article_id) = 1
