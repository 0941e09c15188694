-- Final subscription tier and billing ids per account from subscription events.
WITH w AS (
  SELECT DISTINCT ON (seq) seq, ts, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE route = '/webhook'
), e AS (
  SELECT seq, ts, b,
    CASE WHEN json_type(b, '$.id') = 'VARCHAR' THEN json_extract_string(b, '$.id') END AS event_id,
    CASE WHEN json_type(b, '$.type') = 'VARCHAR' THEN json_extract_string(b, '$.type') END AS t,
    CASE WHEN json_type(b, '$.data.object.metadata.type') = 'VARCHAR' THEN json_extract_string(b, '$.data.object.metadata.type') END AS mt
  FROM w WHERE COALESCE(json_type(b) = 'OBJECT', FALSE)
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM e) WHERE rn = 1
), hooks AS (
  SELECT CASE WHEN json_type(b, '$.data.object.metadata.userId') = 'VARCHAR' THEN json_extract_string(b, '$.data.object.metadata.userId') END AS user_id,
    ts, seq, t = 'customer.subscription.deleted' AS is_delete,
    CASE WHEN t = 'customer.subscription.deleted' THEN 'free'
         WHEN json_type(b, '$.data.object.metadata.tier') = 'VARCHAR' THEN json_extract_string(b, '$.data.object.metadata.tier') END AS tier,
    CASE WHEN json_type(b, '$.data.object.customer') = 'VARCHAR' THEN json_extract_string(b, '$.data.object.customer') END AS customer,
    CASE WHEN t <> 'customer.subscription.deleted' AND json_type(b, '$.data.object.subscription') = 'VARCHAR'
         THEN json_extract_string(b, '$.data.object.subscription') END AS subscription
  FROM firsts
  WHERE (t IN ('checkout.session.completed', 'checkout.session.async_payment_succeeded') AND mt = 'subscription')
     OR t = 'customer.subscription.deleted'
), ev AS (
  SELECT user_id, ts, seq, tier, NOT is_delete AS sets_customer, customer, TRUE AS sets_subscription, subscription
  FROM hooks WHERE is_delete OR tier IN ('pro', 'enterprise')
  UNION ALL
  SELECT user_id, ts, seq, tier, FALSE, NULL, FALSE, NULL FROM (
    SELECT q.user_id, q.ts, q.seq,
      CASE WHEN json_type(CASE WHEN json_valid(q.body) THEN q.body END, '$.tier') = 'VARCHAR'
           THEN json_extract_string(CASE WHEN json_valid(q.body) THEN q.body END, '$.tier') END AS tier
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests
          WHERE route = '/v1/users/subscription' AND method = 'PATCH') q WHERE q.rn = 1
  ) WHERE tier IN ('free', 'pro', 'enterprise')
), valid AS (SELECT * FROM ev WHERE user_id IN (SELECT user_id FROM accounts)),
t_last AS (SELECT user_id, tier FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS r FROM valid) WHERE r = 1),
c_last AS (SELECT user_id, customer FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS r FROM valid WHERE sets_customer) WHERE r = 1),
s_last AS (SELECT user_id, subscription FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS r FROM valid WHERE sets_subscription) WHERE r = 1)
SELECT a.user_id,
  COALESCE(t_last.tier, a.subscription_tier) AS subscription_tier,
  CASE WHEN c_last.user_id IS NOT NULL THEN c_last.customer ELSE a.billing_customer_id END AS billing_customer_id,
  CASE WHEN s_last.user_id IS NOT NULL THEN s_last.subscription ELSE a.billing_subscription_id END AS billing_subscription_id
FROM accounts a LEFT JOIN t_last USING (user_id) LEFT JOIN c_last USING (user_id) LEFT JOIN s_last USING (user_id)
