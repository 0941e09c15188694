-- Order creation times with missing values taken from the issue date.
SELECT order_id, COALESCE(created_at, CAST(issue_date AS TIMESTAMPTZ)) AS created_at, created_at IS NULL AS backfilled
FROM order_headers
