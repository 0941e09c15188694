-- One listing id per exact listing name.
SELECT item_name, MIN(item_id) AS item_id, CAST(COUNT(*) AS BIGINT) AS listings FROM listings GROUP BY item_name
