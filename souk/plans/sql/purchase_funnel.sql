-- People who viewed each listing, then put it in their cart, then bought it.
WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests WHERE route = '/cart/items' AND method = 'POST'
), c AS (
  SELECT user_id, ts, CASE WHEN json_valid(body) AND json_type(body, '$.itemId') = 'VARCHAR' THEN json_extract_string(body, '$.itemId') END AS item_id
  FROM q WHERE rn = 1
), v AS (
  SELECT i.item_id, viewer_id, MIN(viewed_at) AS seen_at FROM item_views v JOIN listings i ON i.item_id = v.item_id
  WHERE viewer_id IS NOT NULL AND viewer_id IS DISTINCT FROM i.seller_id GROUP BY 1, 2
), k AS (
  SELECT v.item_id, viewer_id, (SELECT MIN(ts) FROM c WHERE c.item_id = v.item_id AND c.user_id = viewer_id AND ts >= seen_at) AS carted_at FROM v
), b AS (
  SELECT k.*, EXISTS (
    SELECT 1 FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
    WHERE l.item_id = k.item_id AND h.buyer_id = k.viewer_id
      AND COALESCE(h.created_at, CAST(h.issue_date AS TIMESTAMP) AT TIME ZONE 'UTC') >= k.carted_at) AS bought
  FROM k
)
SELECT i.item_id, COUNT(viewer_id) AS viewers, COUNT(carted_at) AS carted, COUNT(*) FILTER (bought) AS buyers,
  COUNT(carted_at) / NULLIF(COUNT(viewer_id), 0) AS cart_rate, COUNT(*) FILTER (bought) / NULLIF(COUNT(carted_at), 0) AS purchase_rate
FROM listings i LEFT JOIN b ON b.item_id = i.item_id GROUP BY i.item_id
