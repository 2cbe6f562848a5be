-- Top five sources and countries of the recent window alone.
WITH ev AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id,
         geo.country AS country,
         traffic_source.source AS source,
         traffic_source.medium AS medium,
         (list_filter(event_params, lambda p: p.key = 'page_title'))[1].value.string_value AS page_title
  FROM web_events
),
tagged AS (
  SELECT *, 'recent' AS period FROM ev WHERE event_date BETWEEN DATE '2024-06-27' AND DATE '2024-06-30'
  UNION ALL
  SELECT *, 'previous' AS period FROM ev WHERE event_date BETWEEN DATE '2024-06-24' AND DATE '2024-06-27'
),
metrics AS (
  SELECT period, 'pageviews' AS metric, page_title AS label, count(*) AS value
  FROM tagged WHERE event_name = 'page_view' GROUP BY period, page_title
  UNION ALL
  SELECT period, 'countries' AS metric, country AS label, count(DISTINCT user_pseudo_id) AS value
  FROM tagged WHERE event_name = 'session_start' GROUP BY period, country
  UNION ALL
  SELECT period, 'sources' AS metric, source || ' / ' || medium AS label, count(*) AS value
  FROM tagged WHERE event_name = 'session_start' GROUP BY period, source, medium
),
summed AS (
  SELECT metric, label, CAST(sum(value) AS BIGINT) AS value
  FROM metrics WHERE period = 'recent' AND metric IN ('sources', 'countries') GROUP BY metric, label
)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, label ASC NULLS LAST) AS INTEGER)
       AS rank, label, value
FROM summed
QUALIFY rank <= 5
