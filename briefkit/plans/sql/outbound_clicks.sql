-- Click-throughs per linked host and window.
WITH ev AS (
  SELECT event_date, event_name, user_pseudo_id,
         (list_filter(event_params, lambda p: p.key = 'page_title'))[1].value.string_value AS page_title,
         (list_filter(event_params, lambda p: p.key = 'engagement_time_msec'))[1].value.int_value AS msec,
         (list_filter(event_params, lambda p: p.key = 'percent_scrolled'))[1].value.int_value AS scrolled,
         (list_filter(event_params, lambda p: p.key = 'link_url'))[1].value.string_value AS link_url
  FROM web_events
),
tagged AS (
  SELECT *, 'recent' AS period FROM ev WHERE event_date BETWEEN DATE '2024-06-27' AND DATE '2024-06-30'
  UNION ALL
  SELECT *, 'previous' AS period FROM ev WHERE event_date BETWEEN DATE '2024-06-24' AND DATE '2024-06-27'
)
SELECT period,
       CASE WHEN strpos(link_url, '://') > 0 THEN lower(regexp_extract(link_url, '://([^/?#:]*)', 1)) END AS host,
       count(*) AS clicks, count(DISTINCT user_pseudo_id) AS users
FROM tagged WHERE event_name = 'click'
GROUP BY period, host
