-- Listing-tag links after the logged additions and removals: the last operation per pair wins.
WITH q AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests
    WHERE (route = '/items/tags' AND method = 'POST') OR (route = '/items/{itemId}/tags' AND method = 'DELETE')
  ) WHERE rn = 1
), r AS (
  SELECT seq, user_id, route,
    CASE WHEN route = '/items/tags' THEN
           CASE WHEN json_type(b, '$.itemId') = 'VARCHAR' THEN json_extract_string(b, '$.itemId') END
         ELSE path_id END AS item_id,
    CASE WHEN json_type(b, '$.tags') = 'ARRAY' THEN
           CASE WHEN route = '/items/tags' THEN CAST(json_extract(b, '$.tags') AS VARCHAR[])
                ELSE list_transform(CAST(json_extract(b, '$.tags') AS VARCHAR[]), lambda x: trim(x)) END
         WHEN json_type(b, '$.tags') = 'VARCHAR' THEN
           list_transform(string_split(json_extract_string(b, '$.tags'), ','), lambda x: trim(x))
    END AS names
  FROM q
), ops AS (
  SELECT r.item_id, r.seq, lower(n) AS tag_name, CASE WHEN r.route = '/items/tags' THEN 'add' ELSE 'remove' END AS op,
         r.user_id, r.route
  FROM r, unnest(r.names) AS u(n)
  WHERE length(lower(n)) > 0
), allowed AS (
  SELECT o.* FROM ops o LEFT JOIN listings i ON i.item_id = o.item_id
  WHERE o.op = 'remove' OR (i.item_id IS NOT NULL AND i.seller_id = o.user_id)
), last_op AS (
  SELECT item_id, tag_name, arg_max(op, seq) AS op FROM allowed GROUP BY 1, 2
), cur AS (
  SELECT DISTINCT lt.item_id, t.tag_name FROM listing_tags lt JOIN tags t ON t.tag_id = lt.tag_id
), final AS (
  SELECT c.item_id, c.tag_name FROM cur c LEFT JOIN last_op l USING (item_id, tag_name)
  WHERE l.op IS NULL OR l.op = 'add'
  UNION
  SELECT item_id, tag_name FROM last_op WHERE op = 'add'
)
SELECT item_id, tag_name FROM final WHERE item_id IN (SELECT item_id FROM listings)
