-- First failing check of each logged listing request (v1 and v2).
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests WHERE route IN ('/items', '/v2/items') AND method = 'POST') WHERE rn = 1
), p AS (
  SELECT request_id, CASE WHEN route = '/v2/items' THEN 2 ELSE 1 END AS version,
         CASE WHEN json_valid(body) THEN body END AS body,
         COALESCE(json_valid(body), FALSE) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS ok FROM q
), r AS (
  SELECT request_id, version,
    CASE WHEN NOT ok THEN 'bad_json'
      WHEN json_type(body, '$.itemName') IS DISTINCT FROM 'VARCHAR'
           OR length(regexp_replace(json_extract_string(body, '$.itemName'), '^\s+|\s+$', '', 'g')) = 0 THEN 'bad_name'
      WHEN json_type(body, '$.price') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR json_type(body, '$.price') IS NULL
           OR CAST(json_extract(body, '$.price') AS DOUBLE) < 0 THEN 'bad_price'
      WHEN json_type(body, '$.quantityAvailable') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR json_type(body, '$.quantityAvailable') IS NULL
           OR CAST(json_extract(body, '$.quantityAvailable') AS DOUBLE) < 0 THEN 'bad_stock'
      WHEN json_type(body, '$.description') IS NOT NULL AND json_type(body, '$.description') <> 'VARCHAR' THEN 'bad_description'
      WHEN json_type(body, '$.imageUrl') IS NOT NULL AND json_type(body, '$.imageUrl') <> 'VARCHAR' THEN 'bad_image'
      WHEN version = 2 AND (json_type(body, '$.categoryName') IS DISTINCT FROM 'VARCHAR'
           OR length(json_extract_string(body, '$.categoryName')) = 0) THEN 'no_category'
      WHEN version = 2 AND (json_type(body, '$.tags') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.tags') = 0) THEN 'no_tags'
    END AS reason
  FROM p
)
SELECT request_id, CAST(version AS INTEGER) AS version, reason IS NULL AS valid, reason FROM r
