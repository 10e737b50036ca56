-- Settled deposits and withdrawals with official and market USD values and user traits.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), m AS (
  SELECT currency, rate_date, arg_max(rate, published_at) AS rate FROM daily_rates GROUP BY 1, 2
), o AS (
  SELECT o.*, CAST(ROUND(CAST(o.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS amount_usd
  FROM (SELECT * FROM lo WHERE product IN ('DEPOSIT', 'WITHDRAWAL') AND status = 'SETTLED') o
  ASOF LEFT JOIN exchange_rates r ON o.currency = r.currency AND o.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = o.currency
)
SELECT o.id AS operation_id, o.user_id, CASE WHEN o.product = 'DEPOSIT' THEN 'IN' ELSE 'OUT' END AS direction,
  o.provider, o.currency, o.amount, o.amount_usd,
  CASE WHEN o.currency IN ('NGN', 'GHS') THEN CAST(ROUND(CAST(o.amount AS DOUBLE) / CAST(m.rate AS DOUBLE), 4) AS DECIMAL(18,4))
       ELSE o.amount_usd END AS parallel_usd,
  u.tier AS user_tier, u.primary_currency AS user_currency, o.created_at
FROM o LEFT JOIN m ON m.currency = o.currency AND m.rate_date = CAST(o.created_at AS DATE)
LEFT JOIN users u ON u.id = o.user_id
