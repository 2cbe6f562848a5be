-- Articles without a usable reply.
WITH per AS (
  SELECT article_id, count(*) AS attempts, count(reply) AS usable FROM article_replies GROUP BY article_id
),
last AS (
  SELECT article_id, error, requested_at FROM article_replies
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY requested_at DESC, reply_id DESC) = 1
)
SELECT a.article_id, coalesce(per.attempts, 0) AS attempts, last.error AS last_error, last.requested_at AS last_attempt
FROM articles AS a LEFT JOIN per USING (article_id) LEFT JOIN last USING (article_id)
WHERE coalesce(per.usable, 0) = 0
