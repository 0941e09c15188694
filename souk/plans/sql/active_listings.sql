-- In-stock and total listings per seller.
SELECT seller_id,
       CAST(COUNT(*) FILTER (WHERE quantity_available > 0) AS BIGINT) AS active_listings,
       CAST(COUNT(*) AS BIGINT) AS total_listings
FROM listings WHERE seller_id IS NOT NULL GROUP BY seller_id
