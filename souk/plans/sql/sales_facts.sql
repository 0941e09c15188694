-- One row per counted order line with both seller attributions and revenue.
SELECT l.line_id, l.order_id, l.item_id, h.buyer_id,
       h.seller_id AS order_seller_id, i.seller_id AS item_seller_id, i.category_id,
       h.created_at,
       l.quantity,
       CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id
LEFT JOIN listings i ON i.item_id = l.item_id
WHERE h.created_at IS NULL OR h.created_at <= TIMESTAMPTZ '2024-12-20 12:00:00+00'
