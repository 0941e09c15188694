-- Revenue windows per order seller at as_of 2024-12-20 12:00 UTC.
WITH f AS (
  SELECT h.seller_id, h.order_id, h.created_at, l.quantity,
         CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
  FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
  WHERE (h.created_at IS NULL OR h.created_at <= TIMESTAMPTZ '2024-12-20 12:00:00+00')
    AND h.seller_id IS NOT NULL
)
SELECT seller_id,
  CAST(COALESCE(SUM(revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'), 0) AS DOUBLE) AS revenue_this_quarter,
  CAST(COALESCE(SUM(revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'), 0) AS DOUBLE) AS revenue_this_month,
  CAST(COALESCE(SUM(revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
                                        AND created_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'), 0) AS DOUBLE) AS revenue_last_month,
  CAST(COUNT(DISTINCT order_id) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00') AS BIGINT) AS orders_this_quarter,
  CAST(SUM(quantity) AS BIGINT) AS units_total
FROM f GROUP BY seller_id
