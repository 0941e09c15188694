-- Views of existing listings by anyone but their seller.
SELECT v.view_id, v.item_id, v.viewer_id, v.viewed_at
FROM item_views v JOIN listings i ON i.item_id = v.item_id
WHERE v.viewer_id IS NULL OR i.seller_id IS NULL OR v.viewer_id <> i.seller_id
