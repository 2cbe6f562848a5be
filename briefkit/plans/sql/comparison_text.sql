-- The comparison as one text block.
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
compared AS (
  SELECT metric, label,
         CAST(sum(CASE WHEN period = 'recent' THEN value ELSE 0 END) AS BIGINT) AS value_now,
         CAST(sum(CASE WHEN period = 'previous' THEN value ELSE 0 END) AS BIGINT) AS value_prev
  FROM metrics GROUP BY metric, label
),
changed AS (
  SELECT *, round_even(((CAST(value_now - value_prev AS DOUBLE)
                         / CASE WHEN value_prev = 0 THEN 1 ELSE value_prev END) * 100.0) * 10.0, 0) / 10.0 + 0.0
            AS change
  FROM compared
),
top AS (
  SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value_now DESC, label ASC NULLS LAST)
                      AS INTEGER) AS rank,
         label, value_now, value_prev, change
  FROM changed
  QUALIFY rank <= 5
),
lines AS (
  SELECT metric, rank,
         coalesce(label, '(none)') || ' | ' || CAST(value_now AS VARCHAR) || ' | ' || CAST(value_prev AS VARCHAR)
         || ' | ' || printf('%.1f', change) AS line
  FROM top
),
blocks AS (
  SELECT m.i, 'Top ' || m.metric || ' (current vs. previous 3 days):'
              || coalesce(chr(10) || string_agg(lines.line, chr(10) ORDER BY lines.rank), '') AS block
  FROM (VALUES (0, 'pageviews'), (1, 'countries'), (2, 'sources')) AS m(i, metric)
  LEFT JOIN lines ON lines.metric = m.metric
  GROUP BY m.i, m.metric
)
SELECT DATE '2024-06-30' AS as_of, string_agg(block, chr(10) || chr(10) ORDER BY i) AS text FROM blocks
