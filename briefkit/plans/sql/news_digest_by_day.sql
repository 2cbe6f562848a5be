-- The news section for every report date 2024-04-02 .. 2024-06-30 at 12:00 UTC.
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
),
latest AS (
  SELECT article_id, reply_id, regexp_replace(reply, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS reply FROM article_replies WHERE reply IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
relevant AS (SELECT * FROM latest WHERE NOT (lower(regexp_replace(reply, '[.\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'not relevant')),
dates AS (
  SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2024-04-02', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)
),
tagged AS (
  SELECT dates.report_date, cands.* FROM dates JOIN cands
    ON cands.published_at BETWEEN CAST(dates.report_date AS TIMESTAMPTZ) - INTERVAL 12 HOUR
                               AND CAST(dates.report_date AS TIMESTAMPTZ) + INTERVAL 12 HOUR
),
top AS (
  SELECT * FROM tagged
  QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY published_at DESC, article_id) <= 40
),
kept AS (
  SELECT * FROM top
  QUALIFY row_number() OVER (PARTITION BY report_date, split_part(url, '?', 1)
                             ORDER BY published_at DESC, article_id) = 1
),
items AS (
  SELECT kept.report_date, kept.article_id, kept.published_at,
         '<b>' || replace(replace(replace(replace(replace(coalesce(kept.title, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</b><br>' || replace(replace(replace(replace(replace(coalesce(relevant.reply, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '<br><a href=''' || replace(replace(replace(replace(replace(coalesce(kept.url, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '''>' || replace(replace(replace(replace(replace(coalesce(kept.url, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</a><br><br>' AS item
  FROM kept JOIN relevant USING (article_id)
),
agg AS (
  SELECT report_date, count(*) AS n, string_agg(item, '' ORDER BY published_at DESC, article_id) AS digest
  FROM items GROUP BY report_date
)
SELECT dates.report_date, CAST(coalesce(agg.n, 0) AS INTEGER) AS items,
       CASE WHEN coalesce(agg.n, 0) = 0 THEN 'No relevant news articles today.' ELSE agg.digest END AS digest
FROM dates LEFT JOIN agg USING (report_date)
