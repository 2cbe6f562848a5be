-- Every event, loaded and read back unchanged.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, geo, traffic_source FROM web_events
