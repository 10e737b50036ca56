-- Users who referred or were referred, with their payouts and lifetime volume.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), first_tick AS (SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency), a AS (
  SELECT o.*, ROUND(CAST(o.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS usd
  FROM (SELECT * FROM live WHERE is_deleted IS NOT TRUE AND status = 'SETTLED' AND reverse_transfer_id IS NULL) o
  ASOF LEFT JOIN exchange_rates r ON o.currency = r.currency AND o.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = o.currency
), v AS (
  SELECT user_id, COUNT(*) FILTER (WHERE product = 'REFERRAL_BONUS') AS n_payouts, SUM(usd) FILTER (WHERE product = 'REFERRAL_BONUS') AS payout_usd,
    SUM(usd) AS total_usd, SUM(usd) FILTER (WHERE product IN ('CASHBACK', 'REFERRAL_BONUS')) AS reward_usd, COUNT(DISTINCT journal_id) AS n_journals
  FROM a GROUP BY user_id
), nodes AS (
  SELECT user_id AS id FROM identity_links WHERE kind = 'REFERRAL' UNION SELECT other_user_id FROM identity_links WHERE kind = 'REFERRAL'
)
SELECT u.id AS user_id, trim(first_name) AS first_name, trim(last_name) AS last_name, primary_currency, created_at, COALESCE(n_payouts, 0) AS n_payouts,
  COALESCE(payout_usd, 0) AS payout_usd, COALESCE(total_usd, 0) AS total_usd, COALESCE(reward_usd, 0) AS reward_usd,
  COALESCE(total_usd, 0) - COALESCE(reward_usd, 0) AS non_reward_usd, COALESCE(n_journals, 0) AS n_journals,
  u.id IN (SELECT user_id FROM identity_links WHERE kind = 'SELFIE_MATCH' AND user_id IS NOT NULL) AS has_similar_selfie
FROM users u SEMI JOIN nodes USING (id) LEFT JOIN v ON v.user_id = u.id WHERE NOT starts_with(u.id, 'hse_')
