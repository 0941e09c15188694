-- Feature rows: price, units, multi-hot tags and one-hot category in sorted vocabulary order.
WITH s AS (
  SELECT item_id, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(price_at_purchase) AS DOUBLE) / COUNT(*) AS price
  FROM order_lines GROUP BY item_id
), t AS (
  SELECT lt.item_id, list_distinct(list(g.tag_name)) AS tags
  FROM listing_tags lt JOIN tags g ON g.tag_id = lt.tag_id GROUP BY lt.item_id
), c AS (
  SELECT i.item_id, lower(trim(c.category_name)) AS category
  FROM listings i JOIN categories c ON c.category_id = i.category_id
), tr AS (
  SELECT s.item_id, s.units, s.price, COALESCE(t.tags, []) AS tags, COALESCE(c.category, 'unknown') AS category
  FROM s LEFT JOIN t USING (item_id) LEFT JOIN c USING (item_id)
)
SELECT tr.item_id, tr.price, tr.units,
  CAST(list_transform((SELECT list_sort(list_distinct(flatten(list(tags)))) FROM tr), lambda x: CASE WHEN list_contains(tr.tags, x) THEN 1 ELSE 0 END) AS INTEGER[]) AS tag_flags,
  CAST(list_transform((SELECT list_sort(list_distinct(list(category))) FROM tr), lambda x: CASE WHEN tr.category = x THEN 1 ELSE 0 END) AS INTEGER[]) AS category_flags
FROM tr
