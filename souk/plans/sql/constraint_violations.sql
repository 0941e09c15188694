-- Rows breaking the declared NOT NULL, CHECK, length, uniqueness and foreign-key rules.
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'user_id' AS column_name FROM accounts WHERE user_id IS NULL
  UNION ALL
  SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'email' AS column_name FROM accounts WHERE email IS NULL
  UNION ALL
  SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'saved' AS column_name FROM accounts WHERE saved IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'category_id' AS column_name FROM categories WHERE category_id IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'category_name' AS column_name FROM categories WHERE category_name IS NULL
  UNION ALL
  SELECT 'tags' AS table_name, CAST(tag_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'tag_id' AS column_name FROM tags WHERE tag_id IS NULL
  UNION ALL
  SELECT 'tags' AS table_name, CAST(tag_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'tag_name' AS column_name FROM tags WHERE tag_name IS NULL
  UNION ALL
  SELECT 'listings' AS table_name, CAST(item_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'item_id' AS column_name FROM listings WHERE item_id IS NULL
  UNION ALL
  SELECT 'listings' AS table_name, CAST(item_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'item_name' AS column_name FROM listings WHERE item_name IS NULL
  UNION ALL
  SELECT 'listings' AS table_name, CAST(item_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'price' AS column_name FROM listings WHERE price IS NULL
  UNION ALL
  SELECT 'listings' AS table_name, CAST(item_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'quantity_available' AS column_name FROM listings WHERE quantity_available IS NULL
  UNION ALL
  SELECT 'listing_tags' AS table_name, tag_id || '|' || item_id AS row_key, 'not_null' AS rule, 'tag_id' AS column_name FROM listing_tags WHERE tag_id IS NULL
  UNION ALL
  SELECT 'listing_tags' AS table_name, tag_id || '|' || item_id AS row_key, 'not_null' AS rule, 'item_id' AS column_name FROM listing_tags WHERE item_id IS NULL
  UNION ALL
  SELECT 'order_headers' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'order_id' AS column_name FROM order_headers WHERE order_id IS NULL
  UNION ALL
  SELECT 'order_headers' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'issue_date' AS column_name FROM order_headers WHERE issue_date IS NULL
  UNION ALL
  SELECT 'order_lines' AS table_name, CAST(line_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'line_id' AS column_name FROM order_lines WHERE line_id IS NULL
  UNION ALL
  SELECT 'order_lines' AS table_name, CAST(line_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'quantity' AS column_name FROM order_lines WHERE quantity IS NULL
  UNION ALL
  SELECT 'order_lines' AS table_name, CAST(line_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'tax_percent_per' AS column_name FROM order_lines WHERE tax_percent_per IS NULL
  UNION ALL
  SELECT 'order_lines' AS table_name, CAST(line_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'tax_percent_total' AS column_name FROM order_lines WHERE tax_percent_total IS NULL
  UNION ALL
  SELECT 'order_lines' AS table_name, CAST(line_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'price_at_purchase' AS column_name FROM order_lines WHERE price_at_purchase IS NULL
  UNION ALL
  SELECT 'vouchers' AS table_name, CAST(voucher_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'voucher_id' AS column_name FROM vouchers WHERE voucher_id IS NULL
  UNION ALL
  SELECT 'vouchers' AS table_name, CAST(voucher_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'code' AS column_name FROM vouchers WHERE code IS NULL
  UNION ALL
  SELECT 'vouchers' AS table_name, CAST(voucher_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'discount_percent' AS column_name FROM vouchers WHERE discount_percent IS NULL
  UNION ALL
  SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'review_id' AS column_name FROM reviews WHERE review_id IS NULL
  UNION ALL
  SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'user_id' AS column_name FROM reviews WHERE user_id IS NULL
  UNION ALL
  SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'item_id' AS column_name FROM reviews WHERE item_id IS NULL
  UNION ALL
  SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'review' AS column_name FROM reviews WHERE review IS NULL
  UNION ALL
  SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'review_date' AS column_name FROM reviews WHERE review_date IS NULL
  UNION ALL
  SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'rating' AS column_name FROM reviews WHERE rating IS NULL
  UNION ALL
  SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'user_name' AS column_name FROM reviews WHERE user_name IS NULL
  UNION ALL
  SELECT 'item_views' AS table_name, CAST(view_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'view_id' AS column_name FROM item_views WHERE view_id IS NULL
  UNION ALL
  SELECT 'item_views' AS table_name, CAST(view_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'item_id' AS column_name FROM item_views WHERE item_id IS NULL
  UNION ALL
  SELECT 'item_views' AS table_name, CAST(view_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'viewed_at' AS column_name FROM item_views WHERE viewed_at IS NULL
  UNION ALL
  SELECT 'refresh_tokens' AS table_name, CAST(token_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'token_id' AS column_name FROM refresh_tokens WHERE token_id IS NULL
  UNION ALL
  SELECT 'refresh_tokens' AS table_name, CAST(token_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'user_id' AS column_name FROM refresh_tokens WHERE user_id IS NULL
  UNION ALL
  SELECT 'refresh_tokens' AS table_name, CAST(token_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'token_hash' AS column_name FROM refresh_tokens WHERE token_hash IS NULL
  UNION ALL
  SELECT 'refresh_tokens' AS table_name, CAST(token_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'expires' AS column_name FROM refresh_tokens WHERE expires IS NULL
  UNION ALL
  SELECT 'refresh_tokens' AS table_name, CAST(token_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'revoked' AS column_name FROM refresh_tokens WHERE revoked IS NULL
  UNION ALL
  SELECT 'refresh_tokens' AS table_name, CAST(token_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'created' AS column_name FROM refresh_tokens WHERE created IS NULL
  UNION ALL
  SELECT 'refresh_tokens' AS table_name, CAST(token_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'session_id' AS column_name FROM refresh_tokens WHERE session_id IS NULL
  UNION ALL
  SELECT 'listings', CAST(item_id AS VARCHAR), 'check', 'price' FROM listings WHERE price < 0
  UNION ALL
  SELECT 'listings', CAST(item_id AS VARCHAR), 'check', 'quantity_available' FROM listings WHERE quantity_available < 0
  UNION ALL
  SELECT 'vouchers', CAST(voucher_id AS VARCHAR), 'check', 'discount_percent' FROM vouchers WHERE discount_percent <= 0 OR discount_percent > 100
  UNION ALL
  SELECT 'reviews', CAST(review_id AS VARCHAR), 'check', 'rating' FROM reviews WHERE rating < 0 OR rating > 5
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'check', 'buyer_id' FROM order_headers WHERE buyer_id = seller_id
  UNION ALL
  SELECT 'accounts', CAST(user_id AS VARCHAR), 'check', 'subscription_tier' FROM accounts WHERE subscription_tier IS NOT NULL AND subscription_tier NOT IN ('free', 'pro', 'enterprise')
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'length', 'document_currency_code' FROM order_headers WHERE length(document_currency_code) > 3
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'length', 'pricing_currency_code' FROM order_headers WHERE length(pricing_currency_code) > 3
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'length', 'tax_currency_code' FROM order_headers WHERE length(tax_currency_code) > 3
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'length', 'requested_invoice_currency_code' FROM order_headers WHERE length(requested_invoice_currency_code) > 3
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'length', 'destination_country_code' FROM order_headers WHERE length(destination_country_code) > 3
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'length', 'status' FROM order_headers WHERE length(status) > 50
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'length', 'order_name' FROM order_headers WHERE length(order_name) > 255
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'length', 'payment_method_code' FROM order_headers WHERE length(payment_method_code) > 255
  UNION ALL
  SELECT 'accounts', CAST(user_id AS VARCHAR), 'length', 'subscription_tier' FROM accounts WHERE length(subscription_tier) > 20
  UNION ALL
  SELECT 'accounts', CAST(user_id AS VARCHAR), 'length', 'user_name' FROM accounts WHERE length(user_name) > 255
  UNION ALL
  SELECT 'accounts', CAST(user_id AS VARCHAR), 'length', 'email' FROM accounts WHERE length(email) > 255
  UNION ALL
  SELECT 'vouchers', CAST(voucher_id AS VARCHAR), 'length', 'code' FROM vouchers WHERE length(code) > 50
  UNION ALL
  SELECT 'listings', CAST(item_id AS VARCHAR), 'length', 'item_name' FROM listings WHERE length(item_name) > 255
  UNION ALL
  SELECT 'reviews', CAST(review_id AS VARCHAR), 'length', 'user_name' FROM reviews WHERE length(user_name) > 255
  UNION ALL
  SELECT 'accounts', CAST(x.user_id AS VARCHAR), 'unique', 'user_id' FROM accounts x WHERE x.user_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT user_id FROM accounts WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1) d WHERE d.user_id = x.user_id)
  UNION ALL
  SELECT 'accounts', CAST(x.user_id AS VARCHAR), 'unique', 'email' FROM accounts x WHERE x.email IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT email FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1) d WHERE d.email = x.email)
  UNION ALL
  SELECT 'categories', CAST(x.category_id AS VARCHAR), 'unique', 'category_id' FROM categories x WHERE x.category_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT category_id FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1) d WHERE d.category_id = x.category_id)
  UNION ALL
  SELECT 'categories', CAST(x.category_id AS VARCHAR), 'unique', 'category_name' FROM categories x WHERE x.category_name IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT category_name FROM categories WHERE category_name IS NOT NULL GROUP BY category_name HAVING COUNT(*) > 1) d WHERE d.category_name = x.category_name)
  UNION ALL
  SELECT 'tags', CAST(x.tag_id AS VARCHAR), 'unique', 'tag_id' FROM tags x WHERE x.tag_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT tag_id FROM tags WHERE tag_id IS NOT NULL GROUP BY tag_id HAVING COUNT(*) > 1) d WHERE d.tag_id = x.tag_id)
  UNION ALL
  SELECT 'tags', CAST(x.tag_id AS VARCHAR), 'unique', 'tag_name' FROM tags x WHERE x.tag_name IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT tag_name FROM tags WHERE tag_name IS NOT NULL GROUP BY tag_name HAVING COUNT(*) > 1) d WHERE d.tag_name = x.tag_name)
  UNION ALL
  SELECT 'listings', CAST(x.item_id AS VARCHAR), 'unique', 'item_id' FROM listings x WHERE x.item_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT item_id FROM listings WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1) d WHERE d.item_id = x.item_id)
  UNION ALL
  SELECT 'listing_tags', x.tag_id || '|' || x.item_id, 'unique', 'tag_id|item_id' FROM listing_tags x WHERE x.tag_id IS NOT NULL AND x.item_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT tag_id, item_id FROM listing_tags WHERE tag_id IS NOT NULL AND item_id IS NOT NULL GROUP BY tag_id, item_id HAVING COUNT(*) > 1) d WHERE d.tag_id = x.tag_id AND d.item_id = x.item_id)
  UNION ALL
  SELECT 'order_headers', CAST(x.order_id AS VARCHAR), 'unique', 'order_id' FROM order_headers x WHERE x.order_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1) d WHERE d.order_id = x.order_id)
  UNION ALL
  SELECT 'order_lines', CAST(x.line_id AS VARCHAR), 'unique', 'line_id' FROM order_lines x WHERE x.line_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT line_id FROM order_lines WHERE line_id IS NOT NULL GROUP BY line_id HAVING COUNT(*) > 1) d WHERE d.line_id = x.line_id)
  UNION ALL
  SELECT 'order_lines', CAST(x.line_id AS VARCHAR), 'unique', 'order_id|item_id' FROM order_lines x WHERE x.order_id IS NOT NULL AND x.item_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT order_id, item_id FROM order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY order_id, item_id HAVING COUNT(*) > 1) d WHERE d.order_id = x.order_id AND d.item_id = x.item_id)
  UNION ALL
  SELECT 'vouchers', CAST(x.voucher_id AS VARCHAR), 'unique', 'voucher_id' FROM vouchers x WHERE x.voucher_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT voucher_id FROM vouchers WHERE voucher_id IS NOT NULL GROUP BY voucher_id HAVING COUNT(*) > 1) d WHERE d.voucher_id = x.voucher_id)
  UNION ALL
  SELECT 'vouchers', CAST(x.voucher_id AS VARCHAR), 'unique', 'code' FROM vouchers x WHERE x.code IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT code FROM vouchers WHERE code IS NOT NULL GROUP BY code HAVING COUNT(*) > 1) d WHERE d.code = x.code)
  UNION ALL
  SELECT 'reviews', CAST(x.review_id AS VARCHAR), 'unique', 'review_id' FROM reviews x WHERE x.review_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT review_id FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1) d WHERE d.review_id = x.review_id)
  UNION ALL
  SELECT 'item_views', CAST(x.view_id AS VARCHAR), 'unique', 'view_id' FROM item_views x WHERE x.view_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT view_id FROM item_views WHERE view_id IS NOT NULL GROUP BY view_id HAVING COUNT(*) > 1) d WHERE d.view_id = x.view_id)
  UNION ALL
  SELECT 'refresh_tokens', CAST(x.token_id AS VARCHAR), 'unique', 'token_id' FROM refresh_tokens x WHERE x.token_id IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT token_id FROM refresh_tokens WHERE token_id IS NOT NULL GROUP BY token_id HAVING COUNT(*) > 1) d WHERE d.token_id = x.token_id)
  UNION ALL
  SELECT 'refresh_tokens', CAST(x.token_id AS VARCHAR), 'unique', 'token_hash' FROM refresh_tokens x WHERE x.token_hash IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT token_hash FROM refresh_tokens WHERE token_hash IS NOT NULL GROUP BY token_hash HAVING COUNT(*) > 1) d WHERE d.token_hash = x.token_hash)
  UNION ALL
  SELECT 'listings', CAST(item_id AS VARCHAR), 'fk', 'seller_id' FROM listings WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT 'listings', CAST(item_id AS VARCHAR), 'fk', 'category_id' FROM listings WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
  UNION ALL
  SELECT 'listing_tags', tag_id || '|' || item_id, 'fk', 'tag_id' FROM listing_tags WHERE tag_id IS NOT NULL AND tag_id NOT IN (SELECT tag_id FROM tags WHERE tag_id IS NOT NULL)
  UNION ALL
  SELECT 'listing_tags', tag_id || '|' || item_id, 'fk', 'item_id' FROM listing_tags WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM listings WHERE item_id IS NOT NULL)
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'fk', 'buyer_id' FROM order_headers WHERE buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT 'order_headers', CAST(order_id AS VARCHAR), 'fk', 'seller_id' FROM order_headers WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT 'order_lines', CAST(line_id AS VARCHAR), 'fk', 'order_id' FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'order_lines', CAST(line_id AS VARCHAR), 'fk', 'item_id' FROM order_lines WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM listings WHERE item_id IS NOT NULL)
  UNION ALL
  SELECT 'reviews', CAST(review_id AS VARCHAR), 'fk', 'user_id' FROM reviews WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT 'reviews', CAST(review_id AS VARCHAR), 'fk', 'item_id' FROM reviews WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM listings WHERE item_id IS NOT NULL)
  UNION ALL
  SELECT 'reviews', CAST(review_id AS VARCHAR), 'fk', 'user_name' FROM reviews WHERE user_name IS NOT NULL AND user_name NOT IN (SELECT user_name FROM accounts WHERE user_name IS NOT NULL)
  UNION ALL
  SELECT 'item_views', CAST(view_id AS VARCHAR), 'fk', 'item_id' FROM item_views WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM listings WHERE item_id IS NOT NULL)
  UNION ALL
  SELECT 'item_views', CAST(view_id AS VARCHAR), 'fk', 'viewer_id' FROM item_views WHERE viewer_id IS NOT NULL AND viewer_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT 'refresh_tokens', CAST(token_id AS VARCHAR), 'fk', 'user_id' FROM refresh_tokens WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
)
