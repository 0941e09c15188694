-- Orders with lines from paid checkout sessions, provider defaults applied.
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
), s AS (
  SELECT seq, body,
    COALESCE(CASE WHEN json_type(body, '$.data.object.metadata.orderId') = 'VARCHAR' THEN json_extract_string(body, '$.data.object.metadata.orderId') END,
             CASE WHEN json_type(body, '$.data.object.id') = 'VARCHAR' THEN json_extract_string(body, '$.data.object.id') END) AS order_id
  FROM routed
  WHERE route = 'order'
    AND (json_type(body, '$.data.object.payment_status') IS DISTINCT FROM 'VARCHAR'
         OR json_extract_string(body, '$.data.object.payment_status') <> 'unpaid')
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn FROM s) WHERE rn = 1
), o AS (
  SELECT order_id, body,
    CASE WHEN json_type(body, '$.data.object.metadata.buyerId') = 'VARCHAR' THEN json_extract_string(body, '$.data.object.metadata.buyerId') END AS buyer_id,
    CASE WHEN json_type(body, '$.data.object.metadata.sellerId') = 'VARCHAR' THEN json_extract_string(body, '$.data.object.metadata.sellerId') END AS seller_id,
    COALESCE(
      CASE WHEN json_type(body, '$.data.object.payment_intent.payment_method.card.brand') = 'VARCHAR'
            AND length(json_extract_string(body, '$.data.object.payment_intent.payment_method.card.brand')) > 0
           THEN json_extract_string(body, '$.data.object.payment_intent.payment_method.card.brand') END,
      CASE WHEN json_type(body, '$.data.object.payment_intent.payment_method.type') = 'VARCHAR'
            AND length(json_extract_string(body, '$.data.object.payment_intent.payment_method.type')) > 0
           THEN json_extract_string(body, '$.data.object.payment_intent.payment_method.type') END,
      'none') AS payment_method,
    COALESCE(CASE WHEN json_type(body, '$.data.object.shipping_details.address.country') = 'VARCHAR'
                  THEN json_extract_string(body, '$.data.object.shipping_details.address.country') END, 'AU') AS country
  FROM f
), li AS (
  SELECT o.*, unnest(CAST(json_extract(o.body, '$.data.object.line_items.data') AS JSON[])) AS x FROM o
  WHERE json_type(o.body, '$.data.object.line_items.data') = 'ARRAY'
)
SELECT order_id, json_extract_string(x, '$.price.product.metadata.item_id') AS item_id, buyer_id, seller_id,
  payment_method, country, 'aud' AS currency, 1.5 AS accounting_cost,
  CAST(COALESCE(CAST(json_extract(x, '$.quantity') AS BIGINT), 0) AS BIGINT) AS quantity,
  COALESCE(CAST(json_extract(x, '$.price.unit_amount') AS BIGINT), 0) / 100.0 AS price
FROM li
WHERE json_type(x, '$.price.product.metadata.item_id') = 'VARCHAR'
