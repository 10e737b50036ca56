-- Received payment of at least 100 USD followed within an hour by a send of 95-120% of it.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), pay AS (
  SELECT * FROM live WHERE is_deleted IS NOT TRUE AND product = 'PAYMENT' AND status = 'SETTLED'
), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), v AS (
  SELECT p.*, CAST(ROUND(CAST(p.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM pay p ASOF LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = p.currency
)
SELECT 'PASS_THROUGH' AS rule, c.counterparty_id AS user_id, d.created_at AS triggered_at,
  [CAST(c.id AS VARCHAR), CAST(d.id AS VARCHAR)] AS txn_ids,
  ROUND(d.usd / c.usd, 2) AS ratio
FROM v c JOIN v d ON d.user_id = c.counterparty_id
  AND d.created_at > c.created_at AND d.created_at <= c.created_at + INTERVAL 60 MINUTE
WHERE c.usd >= 100 AND ROUND(d.usd / c.usd, 2) BETWEEN 0.95 AND 1.20
