-- The ten users with the most events.
WITH per_user AS (
  SELECT user_pseudo_id, count(*) AS events,
         count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
         count(DISTINCT event_date) AS days
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
),
total AS (SELECT count(*) AS n FROM web_events)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_pseudo_id ASC) AS INTEGER) AS rank,
       user_pseudo_id, events, CAST(events AS DOUBLE) / total.n AS share, page_views, days
FROM per_user, total
QUALIFY rank <= 10
