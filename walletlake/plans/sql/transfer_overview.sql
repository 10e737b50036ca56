-- Every transfer with its operation, parties, tiers and USD values.
WITH live AS (
  SELECT * FROM (SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) WHERE is_deleted IS NOT TRUE
), n AS (
  SELECT transfer_id AS t, false AS rev, live.* FROM live WHERE transfer_id IS NOT NULL
  UNION ALL SELECT reverse_transfer_id, true, live.* FROM live WHERE reverse_transfer_id IS NOT NULL
), o AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY t ORDER BY rev, id) = 1
), p AS (
  SELECT t, rev, id, product, NOT rev AND reverse_transfer_id IS NOT NULL AS reversed,
    CASE WHEN product IN ('DEPOSIT', 'CARD_UNLOAD', 'CASHBACK', 'REFERRAL_BONUS') OR product = 'STOCK_TRADE' AND side IN ('SELL', 'DIVIDEND') THEN NULL ELSE user_id END AS a,
    CASE WHEN product IN ('PAYMENT', 'ORDER') THEN counterparty_id WHEN product IN ('DEPOSIT', 'CARD_UNLOAD', 'CASHBACK', 'REFERRAL_BONUS', 'CRYPTO_TRADE')
      OR product = 'STOCK_TRADE' AND side IN ('SELL', 'DIVIDEND') THEN user_id END AS b FROM o
), w AS (
  SELECT x.*, p.id AS operation_id, product, COALESCE(rev, false) AS is_reversal, COALESCE(reversed, false) AS is_reversed,
    CASE WHEN rev THEN b ELSE a END AS sender_id, CASE WHEN rev THEN a ELSE b END AS receiver_id FROM transfers x LEFT JOIN p ON p.t = x.id
), first_tick AS (SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency)
SELECT w.id AS transfer_id, operation_id, product, status, is_reversal, is_reversed, sender_id, s.tier AS sender_tier, receiver_id, v.tier AS receiver_tier,
  origin_currency, origin_amount, CAST(ROUND(CAST(origin_amount AS DECIMAL(38,4)) * COALESCE(r1.rate, f1.rate), 4) AS DECIMAL(18,4)) AS origin_amount_usd,
  destination_currency, destination_amount, CAST(ROUND(CAST(destination_amount AS DECIMAL(38,4)) * COALESCE(r2.rate, f2.rate), 4) AS DECIMAL(18,4)) AS destination_amount_usd,
  w.created_at
FROM w ASOF LEFT JOIN exchange_rates r1 ON w.origin_currency = r1.currency AND w.created_at >= r1.timestamp
ASOF LEFT JOIN exchange_rates r2 ON w.destination_currency = r2.currency AND w.created_at >= r2.timestamp
LEFT JOIN first_tick f1 ON f1.currency = origin_currency LEFT JOIN first_tick f2 ON f2.currency = destination_currency
LEFT JOIN users s ON s.id = sender_id LEFT JOIN users v ON v.id = receiver_id
