-- Outcome of every request to delete an account.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY requested_at, request_id) AS nth FROM account_deletions
), j AS (
  SELECT *, CASE
    WHEN user_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = r.user_id) THEN 'unknown'
    WHEN EXISTS (SELECT 1 FROM listings l WHERE l.seller_id = r.user_id) THEN 'has_listings'
    WHEN EXISTS (SELECT 1 FROM order_headers h WHERE h.buyer_id = r.user_id OR h.seller_id = r.user_id) THEN 'has_orders'
    WHEN EXISTS (SELECT 1 FROM reviews v WHERE v.user_id = r.user_id) THEN 'has_reviews'
    WHEN nth > 1 THEN 'unknown' END AS reason
  FROM r
)
SELECT request_id, user_id, CASE WHEN reason IS NULL THEN 'deleted' ELSE 'refused' END AS status, reason,
  CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM refresh_tokens t WHERE t.user_id = j.user_id) ELSE 0 END AS tokens_removed,
  CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM item_views v WHERE v.viewer_id = j.user_id) ELSE 0 END AS views_anonymised
FROM j
