-- Sessions where a refresh token was presented after being revoked or already used.
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests WHERE route = '/auth/refresh' AND method = 'POST') WHERE rn = 1
), h AS (
  SELECT ts, seq, CASE WHEN json_valid(body) AND json_type(body, '$.refreshToken') = 'VARCHAR'
                       THEN sha256(json_extract_string(body, '$.refreshToken')) END AS token_hash
  FROM p
), j AS (
  SELECT h.ts, t.token_id, t.user_id, t.session_id, t.revoked,
         row_number() OVER (PARTITION BY t.token_id ORDER BY h.ts, h.seq) AS n
  FROM h JOIN refresh_tokens t ON t.token_hash = h.token_hash
)
SELECT session_id, MIN(user_id) AS user_id, MIN(ts) AS first_reuse_at, CAST(COUNT(*) AS BIGINT) AS reuses
FROM j WHERE revoked OR n > 1 GROUP BY session_id
