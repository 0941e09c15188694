-- Revenue per listing seller and calendar month since as_of - 6 months.
WITH f AS (
  SELECT i.seller_id, h.order_id, h.buyer_id, h.created_at, l.quantity, i.category_id,
         CAST(l.price_at_purchase * l.quantity AS DECIMAL(38,6)) AS revenue
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id
  JOIN listings i ON i.item_id = l.item_id
  WHERE (h.created_at IS NULL OR h.created_at <= TIMESTAMPTZ '2024-12-20 12:00:00+00')
    AND i.seller_id IS NOT NULL
), s AS (SELECT DISTINCT seller_id FROM listings WHERE seller_id IS NOT NULL), m AS (
  SELECT seller_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month_start,
         CAST(SUM(revenue) AS DOUBLE) AS revenue
  FROM f
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-06-20 12:00:00+00' AND TIMESTAMPTZ '2024-12-20 12:00:00+00'
  GROUP BY 1, 2
)
SELECT seller_id, month_start, strftime(month_start, '%b') AS month, revenue,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY month_start) AS INTEGER) AS position
FROM m
