-- Articles from an outlet, with the longest matching entry.
WITH outlets AS (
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
)
SELECT * FROM best
