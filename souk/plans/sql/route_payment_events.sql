-- Webhooks parsed, redeliveries dropped, and each event routed.
WITH w AS (
  SELECT DISTINCT ON (seq) seq, ts, body FROM api_requests WHERE route = '/webhook'
), p AS (
  SELECT seq, ts, body, COALESCE(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', FALSE) AS ok FROM w
), e AS (
  SELECT seq, ts, body, ok,
    CASE WHEN ok AND json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS event_id,
    CASE WHEN ok AND json_type(body, '$.type') = 'VARCHAR' THEN json_extract_string(body, '$.type') END AS event_type,
    CASE WHEN ok AND json_type(body, '$.data.object.metadata.type') = 'VARCHAR' THEN json_extract_string(body, '$.data.object.metadata.type') END AS meta_type
  FROM p
), r AS (
  SELECT seq, ts, body, event_id, event_type,
    CASE WHEN NOT ok THEN 'bad_json'
         WHEN event_type IN ('checkout.session.completed', 'checkout.session.async_payment_succeeded') AND meta_type = 'subscription' THEN 'subscription'
         WHEN event_type = 'customer.subscription.deleted' THEN 'subscription'
         WHEN event_type IN ('checkout.session.completed', 'checkout.session.async_payment_succeeded') THEN 'order'
         ELSE 'ignored' END AS route
  FROM e
), routed AS (
  SELECT seq, ts, body, event_id, event_type, route FROM r WHERE route = 'bad_json'
  UNION ALL
  SELECT seq, ts, body, event_id, event_type, route FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM r WHERE route <> 'bad_json'
  ) WHERE rn = 1
)
SELECT seq, event_id, event_type, route FROM routed
