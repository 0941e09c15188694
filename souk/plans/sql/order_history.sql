-- Each account's purchases and sales, newest issue date first.
WITH r AS (
  SELECT buyer_id AS user_id, 'buyer' AS role, order_id, issue_date, status FROM order_headers WHERE buyer_id IS NOT NULL
  UNION ALL
  SELECT seller_id, 'seller', order_id, issue_date, status FROM order_headers WHERE seller_id IS NOT NULL
)
SELECT user_id, role,
  CAST(row_number() OVER (PARTITION BY user_id, role ORDER BY issue_date DESC, order_id ASC) AS INTEGER) AS position,
  order_id, issue_date, status
FROM r
