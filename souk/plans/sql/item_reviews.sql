-- Reviews of existing listings, newest first per listing.
SELECT item_id,
  CAST(row_number() OVER (PARTITION BY item_id ORDER BY review_date DESC, review_id ASC) AS INTEGER) AS position,
  review_id, rating, review, review_date
FROM reviews WHERE item_id IN (SELECT item_id FROM listings)
