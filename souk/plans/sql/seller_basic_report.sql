-- Basic seller report for every seller of listings or orders.
WITH f AS (
  SELECT h.seller_id, h.order_id, h.created_at, l.quantity,
         CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
  FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
  WHERE (h.created_at IS NULL OR h.created_at <= TIMESTAMPTZ '2024-12-20 12:00:00+00')
    AND h.seller_id IS NOT NULL
), p AS (
  SELECT seller_id,
    CAST(COALESCE(SUM(revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'), 0) AS DOUBLE) AS rq,
    CAST(COALESCE(SUM(revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'), 0) AS DOUBLE) AS rm,
    CAST(COALESCE(SUM(revenue) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
                                          AND created_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'), 0) AS DOUBLE) AS rl,
    COUNT(DISTINCT order_id) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00') AS oq,
    SUM(quantity) AS units
  FROM f GROUP BY seller_id
), s AS (
  SELECT seller_id FROM listings WHERE seller_id IS NOT NULL
  UNION SELECT seller_id FROM order_headers WHERE seller_id IS NOT NULL
), a AS (
  SELECT seller_id, COUNT(*) FILTER (WHERE quantity_available > 0) AS active
  FROM listings WHERE seller_id IS NOT NULL GROUP BY seller_id
)
SELECT s.seller_id,
  COALESCE(p.rq, 0.0) AS revenue_this_quarter,
  COALESCE(p.rm, 0.0) AS revenue_this_month,
  CAST(COALESCE(p.oq, 0) AS BIGINT) AS orders_this_quarter,
  CAST(COALESCE(p.units, 0) AS BIGINT) AS items_sold_total,
  CAST(COALESCE(a.active, 0) AS BIGINT) AS active_listings,
  CASE WHEN p.rl > 0 THEN
    sign((p.rm - p.rl) / p.rl * 100) * floor(abs((p.rm - p.rl) / p.rl * 100) * 10.0 + 0.5) / 10.0
  END AS month_over_month
FROM s LEFT JOIN p USING (seller_id) LEFT JOIN a USING (seller_id)
