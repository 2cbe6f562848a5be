-- The 40 newest candidates before deduplication.
WITH terms AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term FROM topic_terms WHERE regexp_replace(term, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
),
matches AS (
  SELECT DISTINCT a.article_id, terms.term
  FROM articles AS a JOIN terms
    ON coalesce(regexp_matches(lower(a.title), '(^|[^\pL\pN])' || regexp_escape(terms.term) || '($|[^\pL\pN])'), false)
    OR coalesce(regexp_matches(lower(a.description), '(^|[^\pL\pN])' || regexp_escape(terms.term) || '($|[^\pL\pN])'), false)
    OR coalesce(regexp_matches(lower(a.content), '(^|[^\pL\pN])' || regexp_escape(terms.term) || '($|[^\pL\pN])'), false)
),
outlets AS (
  SELECT domain, lower(regexp_replace(domain, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS m FROM outlet_domains
  WHERE regexp_replace(domain, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND NOT regexp_matches(regexp_replace(domain, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
),
hosts AS (SELECT article_id, CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host FROM articles),
hits AS (
  SELECT hosts.article_id, hosts.host, outlets.domain, outlets.m
  FROM hosts JOIN outlets ON hosts.host = outlets.m OR ends_with(hosts.host, '.' || outlets.m)
),
best AS (
  SELECT article_id, host, domain FROM hits
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY length(m) DESC, domain) = 1
),
cands AS (
  SELECT * FROM articles
  WHERE language = 'en'
    AND article_id IN (SELECT article_id FROM best)
    AND article_id IN (SELECT article_id FROM matches)
)
SELECT CAST(row_number() OVER (ORDER BY published_at DESC, article_id) AS INTEGER) AS rank, article_id, url, published_at
FROM cands WHERE published_at BETWEEN TIMESTAMPTZ '2024-06-29 12:00:00+00' AND TIMESTAMPTZ '2024-06-30 12:00:00+00'
QUALIFY rank <= 40
