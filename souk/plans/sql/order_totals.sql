-- Item total, tax, payment cost and grand total of valid order requests.
WITH q AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
    FROM api_requests WHERE route = '/orders' AND method = 'POST'
  ) WHERE rn = 1
), b AS (
  SELECT request_id, CASE WHEN json_valid(body) THEN body END AS body, COALESCE(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', FALSE) AS ok FROM q
), c AS (
  SELECT request_id, body, ok,
    ok AND (
      json_type(body, '$.orderName') IS DISTINCT FROM 'VARCHAR' OR trim(json_extract_string(body, '$.orderName')) = ''
      OR json_type(body, '$.sellerId') IS DISTINCT FROM 'VARCHAR' OR trim(json_extract_string(body, '$.sellerId')) = ''
      OR json_type(body, '$.documentCurrencyCode') IS DISTINCT FROM 'VARCHAR' OR trim(json_extract_string(body, '$.documentCurrencyCode')) = ''
      OR json_type(body, '$.pricingCurrencyCode') IS DISTINCT FROM 'VARCHAR' OR trim(json_extract_string(body, '$.pricingCurrencyCode')) = ''
      OR json_type(body, '$.taxCurrencyCode') IS DISTINCT FROM 'VARCHAR' OR trim(json_extract_string(body, '$.taxCurrencyCode')) = ''
      OR json_type(body, '$.requestedInvoiceCurrencyCode') IS DISTINCT FROM 'VARCHAR' OR trim(json_extract_string(body, '$.requestedInvoiceCurrencyCode')) = ''
      OR json_type(body, '$.paymentMethodCode') IS DISTINCT FROM 'VARCHAR' OR trim(json_extract_string(body, '$.paymentMethodCode')) = ''
      OR json_type(body, '$.destinationCountryCode') IS DISTINCT FROM 'VARCHAR' OR trim(json_extract_string(body, '$.destinationCountryCode')) = ''
    ) AS missing,
    ok AND json_type(body, '$.accountingCost') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS bad_cost,
    ok AND (json_type(body, '$.orderLines') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.orderLines') = 0) AS no_lines
  FROM b
), l AS (
  SELECT c.request_id,
    bool_and(COALESCE(
      json_type(x, '$.itemID') = 'VARCHAR' AND length(json_extract_string(x, '$.itemID')) > 0
      AND json_type(x, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(x, '$.quantity') AS DOUBLE) > 0
      AND json_type(x, '$.priceAtPurchase') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(x, '$.priceAtPurchase') AS DOUBLE) >= 0, FALSE)
    ) AS lines_ok
  FROM c, unnest(CAST(json_extract(c.body, '$.orderLines') AS JSON[])) AS u(x)
  WHERE c.ok AND NOT c.missing AND NOT c.bad_cost AND NOT c.no_lines
  GROUP BY c.request_id
), v AS (
  SELECT c.request_id, c.body,
    CASE WHEN NOT c.ok THEN 'bad_json' WHEN c.missing THEN 'missing_field' WHEN c.bad_cost THEN 'bad_accounting_cost'
         WHEN c.no_lines THEN 'no_lines' WHEN NOT l.lines_ok THEN 'bad_line' END AS reason
  FROM c LEFT JOIN l USING (request_id)
), t AS (
  SELECT request_id, body,
    list_reduce(list_prepend(0.0, list_transform(CAST(json_extract(body, '$.orderLines') AS JSON[]),
      lambda x: CAST(json_extract(x, '$.quantity') AS DOUBLE) * CAST(json_extract(x, '$.priceAtPurchase') AS DOUBLE))),
      lambda a, y: a + y) AS items,
    lower(json_extract_string(body, '$.paymentMethodCode')) AS method,
    CAST(json_extract(body, '$.accountingCost') AS DOUBLE) AS accounting
  FROM v WHERE reason IS NULL
)
SELECT request_id, items, items / 11.0 AS tax,
  items * CASE method WHEN 'visa' THEN 0.0058 WHEN 'mastercard' THEN 0.005 ELSE 0.014 END AS payment,
  accounting,
  items + items / 11.0 + items * CASE method WHEN 'visa' THEN 0.0058 WHEN 'mastercard' THEN 0.005 ELSE 0.014 END + accounting AS total
FROM t
