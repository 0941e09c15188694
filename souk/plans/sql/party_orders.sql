-- Order change and delete requests kept only for the order's buyer or seller.
WITH q AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
    FROM api_requests WHERE route = '/orders/{orderId}' AND method IN ('PUT', 'DELETE')
  ) WHERE rn = 1
), j AS (
  SELECT q.request_id, q.method, q.path_id AS order_id,
    CASE WHEN h.order_id IS NULL THEN 'unknown_order'
         WHEN q.user_id IS NULL OR NOT (q.user_id = h.buyer_id IS TRUE OR q.user_id = h.seller_id IS TRUE) THEN 'not_party'
    END AS reason
  FROM q LEFT JOIN order_headers h ON h.order_id = q.path_id
)
SELECT request_id, method, order_id, reason IS NULL AS allowed, reason FROM j
