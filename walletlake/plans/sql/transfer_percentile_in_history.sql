-- Each payment's percent rank within its sender's payments and the pair's payment count.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), v AS (
  SELECT p.*, CAST(ROUND(CAST(p.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM (SELECT * FROM lo WHERE product = 'PAYMENT' AND status = 'SETTLED') p
  ASOF LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = p.currency
)
SELECT id AS operation_id, user_id, usd AS amount_usd,
  percent_rank() OVER (PARTITION BY user_id ORDER BY usd NULLS FIRST) AS pct,
  COUNT(*) OVER (PARTITION BY user_id, counterparty_id) AS pair_count
FROM v
