-- Refresh tokens kept at 2024-12-31 with logouts, logout-all and reused sessions applied.
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
    FROM api_requests WHERE route = '/auth/refresh' AND method = 'POST'
  ) WHERE rn = 1
), h AS (
  SELECT ts, seq, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.refreshToken') = 'VARCHAR'
                       THEN sha256(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.refreshToken')) END AS token_hash
  FROM p
), j AS (
  SELECT t.token_id, t.session_id, t.revoked,
         row_number() OVER (PARTITION BY t.token_id ORDER BY h.ts, h.seq) AS n
  FROM h JOIN refresh_tokens t ON t.token_hash = h.token_hash
), reused AS (
  SELECT DISTINCT session_id FROM j WHERE revoked OR n > 1
), logouts AS (
  SELECT DISTINCT sha256(json_extract_string(b, '$.refreshToken')) AS token_hash
  FROM (SELECT CASE WHEN json_valid(body) THEN body END AS b FROM api_requests
        WHERE route = '/auth/logout' AND method = 'POST')
  WHERE json_type(b, '$.refreshToken') = 'VARCHAR'
), everywhere AS (
  SELECT DISTINCT user_id FROM api_requests
  WHERE route = '/auth/logout-all' AND method = 'POST' AND user_id IS NOT NULL
)
SELECT token_id, user_id, session_id, expires,
  revoked OR token_hash IN (SELECT token_hash FROM logouts)
          OR user_id IN (SELECT user_id FROM everywhere)
          OR session_id IN (SELECT session_id FROM reused) AS revoked
FROM refresh_tokens WHERE expires >= DATE '2024-12-31'
