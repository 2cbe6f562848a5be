-- Parameter keys per event name.
WITH numbered AS (SELECT row_number() OVER () AS rid, event_name, event_params FROM web_events),
entries AS (SELECT rid, event_name, unnest(event_params) AS p FROM numbered)
SELECT event_name, p.key AS key, count(*) AS entries, count(DISTINCT rid) AS events,
       count(p.value.string_value) AS string_values, count(p.value.int_value) AS int_values
FROM entries GROUP BY event_name, p.key
