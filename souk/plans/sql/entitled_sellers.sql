-- Accounts at or above the pro tier.
SELECT user_id,
  CASE WHEN subscription_tier IN ('pro', 'enterprise') THEN subscription_tier ELSE 'free' END AS effective_tier,
  CAST(CASE subscription_tier WHEN 'enterprise' THEN 2 WHEN 'pro' THEN 1 ELSE 0 END AS INTEGER) AS tier_rank
FROM accounts
WHERE subscription_tier IN ('pro', 'enterprise')
