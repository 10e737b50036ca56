-- Lifetime USD volume and journals per user with the reward share.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), a AS (
  SELECT o.*, CAST(ROUND(CAST(o.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM (SELECT * FROM lo WHERE status = 'SETTLED' AND reverse_transfer_id IS NULL) o
  ASOF LEFT JOIN exchange_rates r ON o.currency = r.currency AND o.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = o.currency
), ltv AS (
  SELECT user_id, CAST(COALESCE(SUM(usd), 0) AS DECIMAL(18,4)) AS total_usd,
    CAST(COALESCE(SUM(CASE WHEN product IN ('CASHBACK', 'REFERRAL_BONUS') THEN usd END), 0) AS DECIMAL(18,4)) AS reward_usd,
    COUNT(DISTINCT journal_id) AS n_journals,
    COUNT(DISTINCT CASE WHEN product IN ('CASHBACK', 'REFERRAL_BONUS') THEN journal_id END) AS n_reward_journals
  FROM a GROUP BY user_id
)
SELECT user_id, total_usd, reward_usd, CAST(total_usd - reward_usd AS DECIMAL(18,4)) AS non_reward_usd,
  n_journals, n_reward_journals,
  CASE WHEN total_usd = 0 THEN 0.0 ELSE 100.0 * CAST(reward_usd AS DOUBLE) / CAST(total_usd AS DOUBLE) END AS reward_share
FROM ltv
