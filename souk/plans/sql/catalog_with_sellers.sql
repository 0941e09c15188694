-- Every listing with its seller's user name.
SELECT i.item_id, i.item_name, i.price, i.quantity_available, i.seller_id, a.user_name AS seller_user_name
FROM listings i LEFT JOIN accounts a ON a.user_id = i.seller_id
