-- Lifetime-volume segments at quartiles and the outlier fence, outliers split again.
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
), u AS (
  SELECT u.id AS user_id, u.is_deleted, u.tier, CAST(COALESCE(l.total_usd, 0) AS DECIMAL(18,4)) AS volume_usd
  FROM users u LEFT JOIN ltv l ON l.user_id = u.id WHERE u.is_internal = false
), s AS (
  SELECT *, CASE WHEN is_deleted THEN 'Invalid User' WHEN tier = 'TIER_0' THEN 'Tier_0 User'
                 WHEN volume_usd = 0 THEN 'Non-activated User' END AS aside, CAST(volume_usd AS DOUBLE) AS v FROM u
), q AS (
  SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
    quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS fence
  FROM s WHERE aside IS NULL
), qo AS (
  SELECT quantile_cont(v, 0.25) AS q1o, quantile_cont(v, 0.75) AS q3o FROM s, q WHERE aside IS NULL AND v > fence
)
SELECT user_id, volume_usd, COALESCE(aside,
  CASE WHEN v <= q1 THEN 'Low Value' WHEN v <= q3 THEN 'Middle Base' WHEN v <= fence THEN 'High Base'
       WHEN v <= q1o THEN 'Slight Outlier' WHEN v <= q3o THEN 'Outlier Base' ELSE 'Top User' END) AS segment
FROM s, q, qo
