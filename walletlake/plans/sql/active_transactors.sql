-- Monthly payment (local or cross-border) and card-spend activity per user.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), p AS (
  SELECT o.user_id, o.counterparty_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
    COALESCE(su.primary_currency = ru.primary_currency, false) AS local
  FROM lo o LEFT JOIN users su ON su.id = o.user_id LEFT JOIN users ru ON ru.id = o.counterparty_id
  WHERE o.product = 'PAYMENT' AND o.status = 'SETTLED'
), x AS (
  SELECT user_id, month, local::INT AS l, (NOT local)::INT AS c, 0 AS s FROM p
  UNION ALL SELECT counterparty_id, month, local::INT, (NOT local)::INT, 0 FROM p WHERE counterparty_id IS NOT NULL
  UNION ALL SELECT user_id, CAST(date_trunc('month', timestamp) AS DATE), 0, 0, 1 FROM latest WHERE type = 'SPEND' AND status = 'CLEARED'
)
SELECT user_id, month, SUM(l) AS n_local, SUM(c) AS n_cross_border, SUM(s) AS n_card_spend FROM x GROUP BY 1, 2
