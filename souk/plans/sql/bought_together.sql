-- The ten listings that most orders hold together with each listing.
WITH l AS (
  SELECT DISTINCT order_id, item_id FROM order_lines WHERE order_id IS NOT NULL AND item_id IN (SELECT item_id FROM listings)
), p AS (
  SELECT a.item_id, b.item_id AS other_item_id, COUNT(*) AS orders
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY 1, 2
)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_item_id, orders
FROM p WINDOW w AS (PARTITION BY item_id ORDER BY orders DESC, other_item_id) QUALIFY row_number() OVER w <= 10
