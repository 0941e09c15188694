-- Each listing with sorted tag names and its reviews newest first.
WITH t AS (
  SELECT lt.item_id, list(t.tag_name ORDER BY t.tag_name) AS tag_names
  FROM listing_tags lt JOIN tags t ON t.tag_id = lt.tag_id GROUP BY lt.item_id
), r AS (
  SELECT item_id, list({'review_id': review_id, 'user_name': user_name, 'rating': rating,
                        'review': review, 'review_date': review_date}
                       ORDER BY review_date DESC, review_id ASC) AS reviews
  FROM reviews GROUP BY item_id
)
SELECT i.item_id, i.item_name, COALESCE(t.tag_names, []) AS tag_names, COALESCE(r.reviews, []) AS reviews
FROM listings i LEFT JOIN t USING (item_id) LEFT JOIN r USING (item_id)
