-- This month against last month per order seller, rounded half away from zero.
WITH f AS (
  SELECT h.seller_id, h.created_at,
         CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
  FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
  WHERE (h.created_at IS NULL OR h.created_at <= TIMESTAMPTZ '2024-12-20 12:00:00+00')
    AND h.seller_id IS NOT NULL
), p AS (
  SELECT seller_id,
    CAST(COALESCE(SUM(revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'), 0) AS DOUBLE) AS this_month,
    CAST(COALESCE(SUM(revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
                                          AND created_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'), 0) AS DOUBLE) AS last_month
  FROM f GROUP BY seller_id
)
SELECT seller_id, this_month, last_month,
  CASE WHEN last_month > 0 THEN
    sign((this_month - last_month) / last_month * 100) * floor(abs((this_month - last_month) / last_month * 100) * 10.0 + 0.5) / 10.0
  END AS month_over_month
FROM p
