-- Reply in force per article, with verdict and attempts.
WITH latest AS (
  SELECT article_id, reply_id, regexp_replace(reply, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS reply FROM article_replies WHERE reply IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
relevant AS (SELECT * FROM latest WHERE NOT (lower(regexp_replace(reply, '[.\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'not relevant')),
attempts AS (SELECT article_id, count(*) AS attempts FROM article_replies GROUP BY article_id)
SELECT latest.article_id, latest.reply_id, latest.reply, NOT (lower(regexp_replace(latest.reply, '[.\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'not relevant') AS relevant,
       attempts.attempts
FROM latest JOIN attempts USING (article_id)
