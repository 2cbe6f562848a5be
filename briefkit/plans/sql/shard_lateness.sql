-- Events far from their shard date.
WITH x AS (SELECT event_date, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS t FROM web_events)
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE t = event_date OR t = event_date - 1) AS on_time,
       count(*) FILTER (WHERE t < event_date - 1) AS late,
       count(*) FILTER (WHERE t > event_date) AS ahead,
       CAST(greatest(coalesce(max(event_date - t), 0), 0) AS INTEGER) AS max_days_late
FROM x GROUP BY event_date
