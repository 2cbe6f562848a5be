-- Digest per UTC publication day 2024-04-01 .. 2024-06-30.
WITH latest AS (
  SELECT article_id, reply_id, regexp_replace(reply, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS reply FROM article_replies WHERE reply IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
relevant AS (SELECT * FROM latest WHERE NOT (lower(regexp_replace(reply, '[.\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'not relevant')),
dates AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-04-01', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)
),
items AS (
  SELECT CAST(a.published_at AT TIME ZONE 'UTC' AS DATE) AS day, a.article_id, a.published_at,
         '<b>' || replace(replace(replace(replace(replace(coalesce(a.title, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</b><br>' || replace(replace(replace(replace(replace(coalesce(relevant.reply, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '<br><a href=''' || replace(replace(replace(replace(replace(coalesce(a.url, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '''>' || replace(replace(replace(replace(replace(coalesce(a.url, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</a><br><br>' AS item
  FROM articles AS a JOIN relevant USING (article_id)
),
agg AS (
  SELECT day, count(*) AS n, string_agg(item, '' ORDER BY published_at DESC, article_id) AS digest
  FROM items GROUP BY day
)
SELECT dates.day, CAST(coalesce(agg.n, 0) AS INTEGER) AS items,
       CASE WHEN coalesce(agg.n, 0) = 0 THEN 'No relevant news articles today.' ELSE agg.digest END AS digest
FROM dates LEFT JOIN agg USING (day)
