-- Clean users who are monetised or have three or more settled operations.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), s AS (
  SELECT o.*, (COALESCE(t.flat_fee_amount, 0) > 0 OR COALESCE(t.exchange_rate_fee_percentage, 0) > 0) AS fee
  FROM lo o LEFT JOIN transfers t ON t.id = o.transfer_id
  WHERE o.status = 'SETTLED' AND o.reverse_transfer_id IS NULL
), a AS (
  SELECT user_id, COUNT(*) AS n_settled, COALESCE(bool_or(fee), false) AS is_monetised,
    bool_or(product = 'PAYMENT') AS used_payments, bool_or(product = 'CARD_LOAD') AS used_cards,
    bool_or(product = 'STOCK_TRADE') AS used_stocks, bool_or(product = 'CRYPTO_TRADE') AS used_crypto
  FROM s GROUP BY user_id
)
SELECT a.* FROM a JOIN users u ON u.id = a.user_id
WHERE u.is_internal = false AND u.is_deleted IS NOT TRUE
  AND u.id NOT IN (SELECT user_id FROM identity_links WHERE kind = 'FLAG' AND removed_at IS NULL AND user_id IS NOT NULL)
  AND (a.is_monetised OR a.n_settled >= 3)
