-- Articles without a model reply within 24 hours, among those already due.
WITH clock AS (
  SELECT max(moment) AS now FROM (SELECT fetched_at AS moment FROM articles UNION ALL SELECT requested_at FROM article_replies)
)
SELECT a.article_id, a.fetched_at + INTERVAL 24 HOUR AS due_at, count(r.reply_id) AS attempts
FROM articles AS a
LEFT JOIN article_replies AS r ON r.article_id = a.article_id AND r.requested_at <= a.fetched_at + INTERVAL 24 HOUR
WHERE a.fetched_at + INTERVAL 24 HOUR < (SELECT now FROM clock)
GROUP BY a.article_id, a.fetched_at
HAVING count(r.reply) = 0
