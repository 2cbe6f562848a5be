-- Page views per title and period.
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
)
SELECT period, page_title, count(*) AS views FROM tagged WHERE event_name = 'page_view' GROUP BY period, page_title
