-- Responses that yield no articles, with the reason.
WITH valid AS (SELECT * FROM news_responses WHERE json_valid(payload)),
checked AS (
  SELECT response_id, fetched_at,
         coalesce(json_extract_string(payload, '$.status'), '') = 'ok' AS ok,
         json_extract_string(payload, '$.code') AS code, json_extract_string(payload, '$.message') AS message,
         coalesce(CASE WHEN json_type(payload, '$.articles') = 'ARRAY' THEN json_array_length(payload, '$.articles') END, 0)
           AS n
  FROM valid
)
SELECT response_id, fetched_at, 'malformed' AS reason, CAST(NULL AS VARCHAR) AS code, CAST(NULL AS VARCHAR) AS message
FROM news_responses WHERE NOT json_valid(payload)
UNION ALL
SELECT response_id, fetched_at, 'error', code, message FROM checked WHERE NOT ok
UNION ALL
SELECT response_id, fetched_at, 'empty', NULL, NULL FROM checked WHERE ok AND n = 0
