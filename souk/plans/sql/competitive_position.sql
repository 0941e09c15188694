-- Percent rank of each seller's 90-day revenue within their primary category.
WITH f AS (
  SELECT i.seller_id, h.order_id, h.buyer_id, h.created_at, l.quantity, i.category_id,
         CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id
  JOIN listings i ON i.item_id = l.item_id
  WHERE (h.created_at IS NULL OR h.created_at <= TIMESTAMPTZ '2024-12-20 12:00:00+00')
    AND i.seller_id IS NOT NULL
), s AS (SELECT DISTINCT seller_id FROM listings WHERE seller_id IS NOT NULL), c AS (
  SELECT seller_id, category_id, COUNT(*) AS n FROM listings WHERE seller_id IS NOT NULL GROUP BY 1, 2
), prim AS (
  SELECT seller_id, category_id FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, category_id ASC NULLS LAST) AS rk FROM c
  ) WHERE rk = 1
), allf AS (
  SELECT i.seller_id, i.category_id, CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
  FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id JOIN listings i ON i.item_id = l.item_id
  WHERE h.created_at BETWEEN TIMESTAMPTZ '2024-09-21 12:00:00+00' AND TIMESTAMPTZ '2024-12-20 12:00:00+00'
    AND i.category_id IS NOT NULL
), cr AS (
  SELECT category_id, seller_id, SUM(revenue) AS revenue FROM allf GROUP BY 1, 2
), rk AS (
  SELECT category_id, seller_id, percent_rank() OVER (PARTITION BY category_id ORDER BY revenue) AS pr FROM cr
), j AS (
  SELECT s.seller_id, COALESCE(rk.pr, 0.0) AS pct_rank
  FROM s LEFT JOIN prim USING (seller_id)
  LEFT JOIN rk ON rk.seller_id = s.seller_id AND rk.category_id = prim.category_id
)
SELECT seller_id, pct_rank,
  CASE WHEN pct_rank >= 0.9 THEN 'leading' WHEN pct_rank >= 0.7 THEN 'strong'
       WHEN pct_rank >= 0.4 THEN 'mid' ELSE 'emerging' END AS competitive_position,
  sign(pct_rank * 100) * floor(abs(pct_rank * 100) * 10.0 + 0.5) / 10.0 AS market_share_segment
FROM j
