-- Voucher applications accepted or refused, first failing check wins.
WITH q AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
    FROM api_requests WHERE route = '/vouchers/apply' AND method = 'POST'
  ) WHERE rn = 1
), p AS (
  SELECT request_id, user_id, ts,
    CASE WHEN COALESCE(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', FALSE) AND json_type(body, '$.code') = 'VARCHAR'
         THEN json_extract_string(body, '$.code') END AS code
  FROM q
), j AS (
  SELECT p.*, v.voucher_id, v.discount_percent, v.expires_at, v.usage_limit, v.times_used,
    CASE WHEN COALESCE(length(p.code), 0) = 0 THEN 'no_code'
         WHEN v.voucher_id IS NULL THEN 'unknown_code'
         WHEN v.expires_at < p.ts THEN 'expired'
         WHEN v.usage_limit IS NOT NULL AND v.usage_limit <> 0 AND v.times_used >= v.usage_limit THEN 'limit_reached'
         ELSE 'accepted' END AS status
  FROM p LEFT JOIN vouchers v ON v.code = p.code
)
SELECT request_id, user_id, code, status, voucher_id,
  CASE WHEN status = 'accepted' THEN CAST(discount_percent AS DOUBLE) END AS discount_percent
FROM j
