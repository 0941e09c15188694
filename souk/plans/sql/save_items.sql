-- Saved lists with new listings appended in request order, skipping repeats.
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests WHERE route = '/saved' AND method = 'POST') WHERE rn = 1
), p AS (
  SELECT user_id, seq, CASE WHEN json_valid(body) AND json_type(body, '$.itemId') = 'VARCHAR'
                            THEN json_extract_string(body, '$.itemId') END AS item_id
  FROM q
), ok AS (
  SELECT p.* FROM p WHERE user_id IN (SELECT user_id FROM accounts) AND item_id IN (SELECT item_id FROM listings)
), firsts AS (
  SELECT user_id, item_id, MIN(seq) AS s FROM ok GROUP BY 1, 2
), n AS (
  SELECT f.user_id, list(f.item_id ORDER BY f.s) AS new_items
  FROM firsts f JOIN accounts a ON a.user_id = f.user_id
  WHERE NOT list_contains(a.saved, f.item_id)
  GROUP BY f.user_id
), touched AS (SELECT DISTINCT user_id FROM ok)
SELECT a.user_id, list_concat(a.saved, COALESCE(n.new_items, [])) AS saved
FROM accounts a JOIN touched USING (user_id) LEFT JOIN n USING (user_id)
