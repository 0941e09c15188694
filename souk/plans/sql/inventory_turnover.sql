-- Mean days from listing to last edit over sold-out listings, per seller.
WITH s AS (SELECT DISTINCT seller_id FROM listings WHERE seller_id IS NOT NULL),
d AS (
  SELECT seller_id, AVG((epoch_us(last_updated) - epoch_us(created_at)) / 86400000000.0) AS days
  FROM listings
  WHERE quantity_available = 0 AND last_updated > created_at
  GROUP BY seller_id
)
SELECT s.seller_id,
  CAST(COALESCE(sign(d.days) * floor(abs(d.days) + 0.5), 0) AS BIGINT) AS inventory_turnover_days
FROM s LEFT JOIN d USING (seller_id)
