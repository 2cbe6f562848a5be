-- The three metrics per shard date over the whole table.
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
