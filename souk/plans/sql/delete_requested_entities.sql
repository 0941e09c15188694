-- Logged listing and order deletions with blocking rules, applied in seq order.
WITH q AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests
    WHERE method = 'DELETE' AND route IN ('/items/{itemId}', '/orders/{orderId}')
  ) WHERE rn = 1
), r AS (
  SELECT q.request_id, q.seq, 'listing' AS entity, q.path_id AS target_id,
    CASE WHEN i.item_id IS NULL THEN 'unknown'
         WHEN q.user_id IS NULL OR i.seller_id IS NULL OR q.user_id <> i.seller_id THEN 'not_owner'
         WHEN q.path_id IN (SELECT item_id FROM listing_tags) OR q.path_id IN (SELECT item_id FROM reviews) THEN 'blocked'
    END AS pre
  FROM q LEFT JOIN listings i ON i.item_id = q.path_id WHERE q.route = '/items/{itemId}'
  UNION ALL
  SELECT q.request_id, q.seq, 'order', q.path_id,
    CASE WHEN h.order_id IS NULL THEN 'unknown'
         WHEN NOT (q.user_id = h.buyer_id IS TRUE OR q.user_id = h.seller_id IS TRUE) THEN 'not_party'
         WHEN q.path_id IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL) THEN 'blocked'
    END
  FROM q LEFT JOIN order_headers h ON h.order_id = q.path_id WHERE q.route = '/orders/{orderId}'
), w AS (SELECT entity, target_id, MIN(seq) AS win FROM r WHERE pre IS NULL GROUP BY 1, 2)
SELECT r.request_id, r.entity, r.target_id,
  CASE WHEN CASE WHEN r.seq > w.win THEN 'unknown' ELSE r.pre END IS NULL THEN 'deleted' ELSE 'refused' END AS status,
  CASE WHEN r.seq > w.win THEN 'unknown' ELSE r.pre END AS reason
FROM r LEFT JOIN w USING (entity, target_id)
