-- Due reports and recipient entries per date and effective frequency.
WITH dates AS (SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2024-04-01', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)),
s AS (SELECT subscription_id, coalesce(upper(regexp_replace(frequency, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'DAILY') AS e, coalesce(len(recipients), 0) AS r FROM subscriptions)
SELECT dates.d AS report_date, s.e AS effective, count(*) AS subscriptions, CAST(sum(s.r) AS BIGINT) AS recipients
FROM s, dates WHERE CASE e WHEN 'DAILY' THEN true WHEN 'WEEKLY' THEN isodow(d) = 1 WHEN 'FORTNIGHTLY' THEN isodow(d) = 1 AND CAST(floor((d - DATE '2024-05-06') / 7.0) AS BIGINT) % 2 = 0 ELSE false END GROUP BY dates.d, s.e
