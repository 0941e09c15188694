-- The category holding most of each seller's listings; ties to the smallest id, NULL last.
WITH c AS (
  SELECT seller_id, category_id, COUNT(*) AS n FROM listings WHERE seller_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, category_id ASC NULLS LAST) AS rk FROM c
)
SELECT seller_id, category_id AS primary_category_id, CAST(n AS BIGINT) AS listing_count FROM r WHERE rk = 1
