-- Listings of known seller accounts.
SELECT i.seller_id, i.item_id, i.item_name, i.price, i.quantity_available = 0 AS sold_out
FROM listings i WHERE i.seller_id IN (SELECT user_id FROM accounts)
