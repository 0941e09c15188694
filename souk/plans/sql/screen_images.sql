-- Image uploads accepted only as JPEG, PNG or WebP base64 data URIs.
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests WHERE route = '/v1/agent/process' AND method = 'POST') WHERE rn = 1
), p AS (
  SELECT request_id, COALESCE(json_type(b) = 'OBJECT', FALSE) AS ok,
    CASE WHEN json_type(b, '$.imageBase64') = 'VARCHAR' THEN json_extract_string(b, '$.imageBase64') END AS val
  FROM (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS b FROM q)
), r AS (
  SELECT request_id, ok, val,
    regexp_matches(val, '^data:([^;,]*);base64,(.*)$', 's') AS is_uri,
    regexp_extract(val, '^data:([^;,]*);base64,(.*)$', 1) AS media,
    regexp_extract(val, '^data:([^;,]*);base64,(.*)$', 2) AS payload
  FROM p
), s AS (
  SELECT request_id, media, payload,
    CASE WHEN NOT ok THEN 'bad_json'
         WHEN NOT COALESCE(is_uri, FALSE) THEN 'not_data_uri'
         WHEN media NOT IN ('image/jpeg', 'image/png', 'image/webp') THEN 'bad_type'
         WHEN NOT regexp_matches(payload, '^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$') THEN 'bad_base64'
    END AS reason
  FROM r
)
SELECT request_id, reason IS NULL AS accepted, CASE WHEN reason IS NULL THEN media END AS media_type,
  CASE WHEN reason IS NULL THEN CAST(octet_length(from_base64(payload)) AS BIGINT) END AS payload_bytes, reason
FROM s
