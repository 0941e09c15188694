-- Live refresh-token sessions at 2024-12-31.
SELECT token_id, user_id, session_id, device_info, created, expires
FROM refresh_tokens WHERE NOT revoked AND expires > DATE '2024-12-31'
