-- Five most viewed titles per country over the whole table.
WITH ev AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id,
         geo.country AS country,
         traffic_source.source AS source,
         traffic_source.medium AS medium,
         (list_filter(event_params, lambda p: p.key = 'page_title'))[1].value.string_value AS page_title
  FROM web_events
),
views AS (
  SELECT country, page_title, count(*) AS views FROM ev WHERE event_name = 'page_view' GROUP BY country, page_title
)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY views DESC, page_title ASC NULLS LAST)
                     AS INTEGER) AS rank, page_title, views
FROM views
QUALIFY rank <= 5
