-- The top-five comparison for every report date 2024-04-07 .. 2024-06-30.
WITH ev AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id,
         geo.country AS country,
         traffic_source.source AS source,
         traffic_source.medium AS medium,
         (list_filter(event_params, lambda p: p.key = 'page_title'))[1].value.string_value AS page_title
  FROM web_events
),
dates AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2024-04-07', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)
),
tagged AS (
  SELECT dates.as_of, 'recent' AS period, ev.* FROM dates JOIN ev ON ev.event_date BETWEEN dates.as_of - 3 AND dates.as_of
  UNION ALL
  SELECT dates.as_of, 'previous' AS period, ev.* FROM dates JOIN ev ON ev.event_date BETWEEN dates.as_of - 6 AND dates.as_of - 3
),
metrics AS (
  SELECT as_of, period, 'pageviews' AS metric, page_title AS label, count(*) AS value
  FROM tagged WHERE event_name = 'page_view' GROUP BY as_of, period, page_title
  UNION ALL
  SELECT as_of, period, 'countries', country, count(DISTINCT user_pseudo_id)
  FROM tagged WHERE event_name = 'session_start' GROUP BY as_of, period, country
  UNION ALL
  SELECT as_of, period, 'sources', source || ' / ' || medium, count(*)
  FROM tagged WHERE event_name = 'session_start' GROUP BY as_of, period, source, medium
),
compared AS (
  SELECT as_of, metric, label,
         CAST(sum(CASE WHEN period = 'recent' THEN value ELSE 0 END) AS BIGINT) AS value_now,
         CAST(sum(CASE WHEN period = 'previous' THEN value ELSE 0 END) AS BIGINT) AS value_prev
  FROM metrics GROUP BY as_of, metric, label
)
SELECT as_of, metric,
       CAST(row_number() OVER (PARTITION BY as_of, metric ORDER BY value_now DESC, label ASC NULLS LAST) AS INTEGER)
       AS rank,
       label, value_now, value_prev,
       round_even(((CAST(value_now - value_prev AS DOUBLE)
                    / CASE WHEN value_prev = 0 THEN 1 ELSE value_prev END) * 100.0) * 10.0, 0) / 10.0 + 0.0 AS change
FROM compared
QUALIFY rank <= 5
