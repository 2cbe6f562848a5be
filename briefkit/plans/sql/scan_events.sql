-- Event shards from 2024-06-24 to 2024-06-30.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, geo, traffic_source
FROM web_events WHERE event_date BETWEEN DATE '2024-06-24' AND DATE '2024-06-30'
