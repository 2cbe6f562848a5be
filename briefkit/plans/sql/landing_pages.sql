-- Session starts per landing title and source label in the recent window.
WITH ev AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id,
         geo.country AS country,
         traffic_source.source AS source,
         traffic_source.medium AS medium,
         (list_filter(event_params, lambda p: p.key = 'page_title'))[1].value.string_value AS page_title
  FROM web_events
)
SELECT page_title, source || ' / ' || medium AS source_label, count(*) AS sessions,
       count(DISTINCT user_pseudo_id) AS users
FROM ev
WHERE event_name = 'session_start' AND event_date BETWEEN DATE '2024-06-27' AND DATE '2024-06-30'
GROUP BY page_title, source_label
