-- Booked sales, commission and payout per seller, month and currency, and the correction that present lines make due.
WITH s AS (
  SELECT order_id, CAST(SUM(quantity * price_at_purchase) AS DECIMAL(28,6)) AS items FROM order_lines GROUP BY 1
), o AS (
  SELECT h.*, COALESCE(s.items, 0) AS items,
    round(COALESCE(s.items, 0) * CASE seller_tier_at_sale WHEN 'pro' THEN 0.125 WHEN 'enterprise' THEN 0.120 ELSE 0.130 END, 2) AS commission
  FROM order_headers h LEFT JOIN s USING (order_id)
  WHERE seller_id IS NOT NULL AND items_subtotal IS NOT NULL AND platform_fee IS NOT NULL AND seller_payout IS NOT NULL
)
SELECT seller_id, CAST(date_trunc('month', COALESCE(CAST(created_at AT TIME ZONE 'UTC' AS DATE), issue_date)) AS DATE) AS month,
  upper(document_currency_code) AS currency, COUNT(*) AS orders,
  CAST(SUM(items_subtotal) AS DECIMAL(38,6)) AS items_subtotal, CAST(SUM(platform_fee) AS DECIMAL(38,6)) AS platform_fee,
  CAST(SUM(seller_payout) AS DECIMAL(38,6)) AS seller_payout, CAST(SUM(items - commission) AS DECIMAL(38,6)) AS due_payout,
  CAST(SUM(items - commission) - SUM(seller_payout) AS DECIMAL(38,6)) AS correction
FROM o GROUP BY 1, 2, 3
