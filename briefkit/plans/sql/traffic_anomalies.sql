-- Every label on every calendar date, compared with its 28 dates before.
WITH daily AS (
  WITH ev AS (
    SELECT event_date, event_timestamp, event_name, user_pseudo_id,
           geo.country AS country,
           traffic_source.source AS source,
           traffic_source.medium AS medium,
           (list_filter(event_params, lambda p: p.key = 'page_title'))[1].value.string_value AS page_title
    FROM web_events
  )
  SELECT event_date, 'pageviews' AS metric, page_title AS label, count(*) AS value
  FROM ev WHERE event_name = 'page_view' GROUP BY event_date, page_title
  UNION ALL
  SELECT event_date, 'countries', country, count(DISTINCT user_pseudo_id)
  FROM ev WHERE event_name = 'session_start' GROUP BY event_date, country
  UNION ALL
  SELECT event_date, 'sources', source || ' / ' || medium AS label, count(*)
  FROM ev WHERE event_name = 'session_start' GROUP BY event_date, label
), span AS (
  SELECT min(event_date) AS first, max(event_date) AS last FROM web_events
), dates AS (
  SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS event_date FROM span
), filled AS (
  SELECT d.event_date, l.metric, l.label, coalesce(v.value, 0)::HUGEINT AS v
  FROM dates d CROSS JOIN (SELECT DISTINCT metric, label FROM daily) l
  LEFT JOIN daily v ON v.event_date = d.event_date AND v.metric = l.metric AND v.label IS NOT DISTINCT FROM l.label
), sums AS (
  SELECT *, sum(v) OVER before AS t, sum(v * v) OVER before AS q
  FROM filled WINDOW before AS (PARTITION BY metric, label ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT event_date, metric, label, v::BIGINT AS value, t / 28 AS expected, (28 * v - t) / sqrt(greatest(28 * q - t * t, 784)) AS score
FROM sums, span
WHERE event_date >= first + 28 AND (28 * v - t) * (28 * v - t) >= 9 * greatest(28 * q - t * t, 784)
