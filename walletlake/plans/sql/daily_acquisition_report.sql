-- Daily acquisition spend, signups and what became of them.
WITH live AS (
  SELECT * FROM (SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) WHERE is_deleted IS NOT TRUE
), first_tick AS (SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day
), ads AS (SELECT CAST(occurred_at AS DATE) AS day, SUM(cost_usd) AS ads FROM acquisition_records WHERE kind = 'COST' GROUP BY 1
), ref AS (
  SELECT CAST(created_at AS DATE) AS day, SUM(CAST(ROUND(CAST(amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4))) AS ref
  FROM (SELECT * FROM live WHERE product = 'REFERRAL_BONUS' AND status = 'SETTLED') o
  ASOF LEFT JOIN exchange_rates r ON o.currency = r.currency AND o.created_at >= r.timestamp LEFT JOIN first_tick f ON f.currency = o.currency GROUP BY 1
), s AS (SELECT * FROM live WHERE status = 'SETTLED' AND reverse_transfer_id IS NULL AND product NOT IN ('CASHBACK', 'REFERRAL_BONUS')
), u AS (
  SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS signups,
    COUNT(*) FILTER (WHERE id IN (SELECT user_id FROM s WHERE user_id IS NOT NULL UNION SELECT counterparty_id FROM s WHERE counterparty_id IS NOT NULL)) AS n_transacted,
    COUNT(*) FILTER (WHERE id IN (SELECT user_id FROM s WHERE product = 'DEPOSIT' AND user_id IS NOT NULL)) AS n_deposited
  FROM users WHERE is_internal = false AND is_admin = false GROUP BY 1
)
SELECT day, COALESCE(ads, 0) AS ad_spend_usd, COALESCE(ref, 0) AS referral_spend_usd, COALESCE(ads, 0) + COALESCE(ref, 0) AS total_spend_usd,
  COALESCE(signups, 0) AS signups, COALESCE(n_transacted, 0) AS n_transacted, COALESCE(n_deposited, 0) AS n_deposited
FROM days LEFT JOIN ads USING (day) LEFT JOIN ref USING (day) LEFT JOIN u USING (day)
