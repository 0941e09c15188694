-- Saved listing ids in long form, in saved order.
SELECT user_id, CAST(pos AS INTEGER) AS position, item_id FROM (
  SELECT user_id, unnest(saved) AS item_id, unnest(range(1, len(saved) + 1)) AS pos FROM accounts
)
