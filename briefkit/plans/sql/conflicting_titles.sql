-- Events with two or more page_title parameters.
WITH t AS (SELECT list_filter(event_params, lambda p: p.key = 'page_title') AS titles FROM web_events)
SELECT titles[1].value.string_value AS first_title, titles[2].value.string_value AS other_title, count(*) AS events
FROM t WHERE len(titles) >= 2 GROUP BY first_title, other_title
