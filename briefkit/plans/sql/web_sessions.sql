-- One row per visit, from ranked events.
WITH ev AS (
  SELECT user_pseudo_id, event_timestamp AS ts, event_name = 'page_view' AS is_view,
         (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS session_id,
         (list_filter(event_params, lambda p: p.key = 'page_title'))[1].value.string_value AS title,
         traffic_source.source || ' / ' || traffic_source.medium AS label
  FROM web_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, session_id, is_view ORDER BY ts, title NULLS LAST) AS from_start,
         row_number() OVER (PARTITION BY user_pseudo_id, session_id, is_view ORDER BY ts DESC, title NULLS LAST) AS from_end,
         row_number() OVER (PARTITION BY user_pseudo_id, session_id ORDER BY ts, label NULLS LAST) AS place
  FROM ev WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
)
SELECT user_pseudo_id, session_id, min(ts) AS started_at, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
       count(*) AS events, count(*) FILTER (is_view) AS page_views,
       max(title) FILTER (is_view AND from_start = 1) AS landing_page,
       max(title) FILTER (is_view AND from_end = 1) AS exit_page,
       max(label) FILTER (place = 1) AS source_label
FROM ranked GROUP BY user_pseudo_id, session_id
