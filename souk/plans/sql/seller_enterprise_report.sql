-- Enterprise report for accounts of tier enterprise.
WITH f AS (
  SELECT i.seller_id, h.order_id, h.buyer_id, h.created_at, l.quantity, i.category_id,
         CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id
  JOIN listings i ON i.item_id = l.item_id
  WHERE (h.created_at IS NULL OR h.created_at <= TIMESTAMPTZ '2024-12-20 12:00:00+00')
    AND i.seller_id IS NOT NULL
), s AS (SELECT user_id AS seller_id FROM accounts WHERE subscription_tier = 'enterprise'),
m AS (
  SELECT seller_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month_start,
         CAST(SUM(revenue) AS DOUBLE) AS y
  FROM f WHERE created_at BETWEEN TIMESTAMPTZ '2024-06-20 12:00:00+00' AND TIMESTAMPTZ '2024-12-20 12:00:00+00'
  GROUP BY 1, 2
), fit AS (
  SELECT seller_id, COUNT(*) AS n, regr_slope(y, t) AS b, regr_intercept(y, t) AS a, MAX(t) AS tl, arg_max(y, t) AS yl
  FROM (SELECT seller_id, CAST(epoch(CAST(month_start AS TIMESTAMP)) AS DOUBLE) AS t, y FROM m) GROUP BY 1
), fc AS (
  SELECT seller_id, floor(CASE
    WHEN n >= 2 THEN greatest(0.0, a + b * (tl + 2592000.0)) + greatest(0.0, a + b * (tl + 5184000.0))
                     + greatest(0.0, a + b * (tl + 7776000.0))
    WHEN n = 1 THEN yl ELSE 0.0 END + 0.5) AS forecast
  FROM fit
), g AS (SELECT seller_id, buyer_id, SUM(revenue) AS spend FROM f GROUP BY 1, 2),
lt AS (SELECT seller_id, COUNT(*) AS ub, CAST(SUM(spend) AS DOUBLE) AS total FROM g GROUP BY 1),
e AS (
  SELECT DISTINCT seller_id, buyer_id FROM f WHERE buyer_id IS NOT NULL
    AND created_at BETWEEN TIMESTAMPTZ '2024-06-20 12:00:00+00' AND TIMESTAMPTZ '2024-09-20 12:00:00+00'
), r AS (
  SELECT DISTINCT seller_id, buyer_id FROM f WHERE buyer_id IS NOT NULL
    AND created_at BETWEEN TIMESTAMPTZ '2024-09-20 12:00:00+00' AND TIMESTAMPTZ '2024-12-20 12:00:00+00'
), ch AS (
  SELECT e.seller_id, COUNT(*) AS n FROM e
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.seller_id = e.seller_id AND r.buyer_id = e.buyer_id)
  GROUP BY 1
), it AS (
  SELECT seller_id, AVG((epoch_us(last_updated) - epoch_us(created_at)) / 86400000000.0) AS days
  FROM listings WHERE quantity_available = 0 AND last_updated > created_at GROUP BY 1
), c AS (
  SELECT seller_id, category_id, COUNT(*) AS n FROM listings WHERE seller_id IS NOT NULL GROUP BY 1, 2
), prim AS (
  SELECT seller_id, category_id FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, category_id ASC NULLS LAST) AS rk FROM c
  ) WHERE rk = 1
), cr AS (
  SELECT i.category_id, i.seller_id, SUM(CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6))) AS revenue
  FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id JOIN listings i ON i.item_id = l.item_id
  WHERE h.created_at BETWEEN TIMESTAMPTZ '2024-09-21 12:00:00+00' AND TIMESTAMPTZ '2024-12-20 12:00:00+00' AND i.category_id IS NOT NULL
  GROUP BY 1, 2
), rk AS (
  SELECT category_id, seller_id, percent_rank() OVER (PARTITION BY category_id ORDER BY revenue) AS pr FROM cr
), cp AS (
  SELECT s.seller_id, COALESCE(rk.pr, 0.0) AS pct FROM s LEFT JOIN prim USING (seller_id)
  LEFT JOIN rk ON rk.seller_id = s.seller_id AND rk.category_id = prim.category_id
)
SELECT s.seller_id,
  COALESCE(fc.forecast, 0.0) AS forecast_next_quarter,
  COALESCE(sign(lt.total / lt.ub) * floor(abs(lt.total / lt.ub) * 100.0 + 0.5) / 100.0, 0.0) AS customer_lifetime_value,
  CAST(COALESCE(lt.ub, 0) AS BIGINT) AS unique_buyers,
  CAST(COALESCE(ch.n, 0) AS BIGINT) AS churn_risk_count,
  CAST(COALESCE(sign(it.days) * floor(abs(it.days) + 0.5), 0) AS BIGINT) AS inventory_turnover_days,
  CASE WHEN cp.pct >= 0.9 THEN 'leading' WHEN cp.pct >= 0.7 THEN 'strong'
       WHEN cp.pct >= 0.4 THEN 'mid' ELSE 'emerging' END AS competitive_position,
  sign(cp.pct * 100) * floor(abs(cp.pct * 100) * 10.0 + 0.5) / 10.0 AS market_share_segment
FROM s LEFT JOIN fc USING (seller_id) LEFT JOIN lt USING (seller_id) LEFT JOIN ch USING (seller_id)
LEFT JOIN it USING (seller_id) LEFT JOIN cp USING (seller_id)
