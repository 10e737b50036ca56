-- Merchant order facts with both parties and USD amounts.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), o AS (SELECT * FROM lo WHERE product = 'ORDER')
SELECT o.id AS operation_id, o.counterparty_id AS merchant_id, o.user_id AS payer_id, o.status, o.currency, o.amount,
  CAST(ROUND(CAST(o.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS amount_usd,
  u.is_business AS merchant_is_business, o.created_at
FROM o ASOF LEFT JOIN exchange_rates r ON o.currency = r.currency AND o.created_at >= r.timestamp
LEFT JOIN first_tick f ON f.currency = o.currency LEFT JOIN users u ON u.id = o.counterparty_id
