-- Article rows of readable search responses.
WITH valid AS (SELECT * FROM news_responses WHERE json_valid(payload)),
ok AS (
  SELECT response_id, from_json(json_extract(payload, '$.articles'), '[{"source":{"name":"VARCHAR"},"author":"VARCHAR","title":"VARCHAR","description":"VARCHAR","url":"VARCHAR","publishedAt":"VARCHAR","content":"VARCHAR"}]') AS arts FROM valid
  WHERE json_extract_string(payload, '$.status') = 'ok' AND json_type(payload, '$.articles') = 'ARRAY'
),
idx AS (SELECT response_id, arts, generate_subscripts(arts, 1) AS i FROM ok)
SELECT response_id, CAST(i - 1 AS INTEGER) AS position, arts[i].source.name AS source_name, arts[i].author AS author,
       arts[i].title AS title, arts[i].description AS description, arts[i].url AS url,
       CAST(arts[i].publishedAt AS TIMESTAMPTZ) AS published_at, arts[i].content AS content
FROM idx
