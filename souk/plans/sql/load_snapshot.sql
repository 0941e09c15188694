-- Row count of every marketplace table.
SELECT 'accounts' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM accounts
UNION ALL SELECT 'categories', COUNT(*) FROM categories
UNION ALL SELECT 'tags', COUNT(*) FROM tags
UNION ALL SELECT 'listings', COUNT(*) FROM listings
UNION ALL SELECT 'listing_tags', COUNT(*) FROM listing_tags
UNION ALL SELECT 'order_headers', COUNT(*) FROM order_headers
UNION ALL SELECT 'order_lines', COUNT(*) FROM order_lines
UNION ALL SELECT 'vouchers', COUNT(*) FROM vouchers
UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
UNION ALL SELECT 'item_views', COUNT(*) FROM item_views
UNION ALL SELECT 'refresh_tokens', COUNT(*) FROM refresh_tokens
UNION ALL SELECT 'api_requests', COUNT(*) FROM api_requests
