-- Next-quarter forecast from a least-squares line over recent monthly revenue.
WITH f AS (
  SELECT i.seller_id, h.order_id, h.buyer_id, h.created_at, l.quantity, i.category_id,
         CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id
  JOIN listings i ON i.item_id = l.item_id
  WHERE (h.created_at IS NULL OR h.created_at <= TIMESTAMPTZ '2024-12-20 12:00:00+00')
    AND i.seller_id IS NOT NULL
), s AS (SELECT DISTINCT seller_id FROM listings WHERE seller_id IS NOT NULL), m AS (
  SELECT seller_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month_start,
         CAST(SUM(revenue) AS DOUBLE) AS y
  FROM f
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-06-20 12:00:00+00' AND TIMESTAMPTZ '2024-12-20 12:00:00+00'
  GROUP BY 1, 2
), p AS (
  SELECT seller_id, CAST(epoch(CAST(month_start AS TIMESTAMP)) AS DOUBLE) AS t, y FROM m
), fit AS (
  SELECT seller_id, COUNT(*) AS n, regr_slope(y, t) AS b, regr_intercept(y, t) AS a,
         MAX(t) AS tl, arg_max(y, t) AS yl
  FROM p GROUP BY seller_id
)
SELECT s.seller_id, CAST(COALESCE(fit.n, 0) AS BIGINT) AS points,
  floor(CASE
    WHEN fit.n >= 2 THEN greatest(0.0, a + b * (tl + 2592000.0)) + greatest(0.0, a + b * (tl + 5184000.0))
                         + greatest(0.0, a + b * (tl + 7776000.0))
    WHEN fit.n = 1 THEN yl
    ELSE 0.0 END + 0.5) AS forecast_next_quarter
FROM s LEFT JOIN fit USING (seller_id)
