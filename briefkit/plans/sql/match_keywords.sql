-- Articles mentioning a watched term as a whole phrase.
WITH terms AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term FROM topic_terms WHERE regexp_replace(term, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
),
matches AS (
  SELECT DISTINCT a.article_id, terms.term
  FROM articles AS a JOIN terms
    ON coalesce(regexp_matches(lower(a.title), '(^|[^\pL\pN])' || regexp_escape(terms.term) || '($|[^\pL\pN])'), false)
    OR coalesce(regexp_matches(lower(a.description), '(^|[^\pL\pN])' || regexp_escape(terms.term) || '($|[^\pL\pN])'), false)
    OR coalesce(regexp_matches(lower(a.content), '(^|[^\pL\pN])' || regexp_escape(terms.term) || '($|[^\pL\pN])'), false)
)
SELECT article_id, CAST(count(DISTINCT term) AS INTEGER) AS terms FROM matches GROUP BY article_id
