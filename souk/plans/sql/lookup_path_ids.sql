-- Whether the listing or order named in a logged request path exists.
WITH r AS (
  SELECT DISTINCT seq, path_id, CASE WHEN route LIKE '%{orderId}%' THEN 'order' ELSE 'listing' END AS entity
  FROM api_requests WHERE path_id IS NOT NULL
)
SELECT seq, entity, path_id,
  CASE WHEN entity = 'order' THEN path_id IN (SELECT order_id FROM order_headers)
       ELSE path_id IN (SELECT item_id FROM listings) END AS "exists"
FROM r
