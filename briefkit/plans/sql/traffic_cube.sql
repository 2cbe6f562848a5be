-- Page views and visitors by every combination of country, source label and page title.
WITH views AS (
  SELECT geo.country AS country, traffic_source.source || ' / ' || traffic_source.medium AS source_label,
         (list_filter(event_params, lambda p: p.key = 'page_title'))[1].value.string_value AS page_title, user_pseudo_id
  FROM web_events WHERE event_name = 'page_view'
)
SELECT grouping(country) = 0 AS by_country, grouping(source_label) = 0 AS by_source, grouping(page_title) = 0 AS by_page,
       country, source_label, page_title, count(*) AS views, count(DISTINCT user_pseudo_id) AS users
FROM views
GROUP BY CUBE (country, source_label, page_title)
HAVING count(*) > 0
