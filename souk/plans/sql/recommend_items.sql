-- Up to 10 listings per recommendation request, most shared tags first.
WITH q AS (
  SELECT request_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
    FROM api_requests WHERE route = '/items/recommendations' AND method = 'POST'
  ) WHERE rn = 1 AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', FALSE)
), p AS (
  SELECT request_id,
    CASE WHEN json_type(body, '$.categoryName') = 'VARCHAR' THEN json_extract_string(body, '$.categoryName') END AS category_name,
    CASE WHEN json_type(body, '$.tags') = 'ARRAY' THEN CAST(json_extract(body, '$.tags') AS VARCHAR[]) END AS tags
  FROM q
), w AS (
  SELECT DISTINCT request_id, category_name, unnest(tags) AS tag_name FROM p
), m AS (
  SELECT w.request_id, i.item_id, COUNT(DISTINCT t.tag_id) AS match_count
  FROM w
  JOIN categories c ON c.category_name = w.category_name
  JOIN tags t ON t.tag_name = w.tag_name
  JOIN listing_tags lt ON lt.tag_id = t.tag_id
  JOIN listings i ON i.item_id = lt.item_id AND i.category_id = c.category_id
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY match_count DESC, item_id ASC) AS rank FROM m
)
SELECT r.request_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, i.item_name, i.price, i.image_url,
       CAST(r.match_count AS BIGINT) AS match_count
FROM r JOIN listings i USING (item_id) WHERE r.rank <= 10
