-- One row per quoted fee with kind, USD value and revenue flag.
WITH first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), f AS (
  SELECT t.id AS transfer_id, t.quote.quote_id AS quote_id, t.status, t.created_at,
    CAST(g.i - 1 AS INTEGER) AS fee_index, t.quote.fees[g.i] AS fee
  FROM transfers t, LATERAL (SELECT unnest(range(1, len(t.quote.fees) + 1)) AS i) g
  WHERE t.quote IS NOT NULL
), k AS (
  SELECT transfer_id, quote_id, fee_index, fee.user_role AS user_role,
    CASE WHEN fee.fee_type = 'FX' THEN 'FX' WHEN fee.flat_fee_amount = fee.debited_amount THEN 'FLAT' ELSE 'PERCENTAGE' END AS fee_kind,
    fee.currency AS currency, fee.debited_amount AS debited_amount, status, created_at
  FROM f
)
SELECT k.transfer_id, k.quote_id, k.fee_index, k.user_role, k.fee_kind, k.currency, k.debited_amount,
  CAST(ROUND(CAST(k.debited_amount AS DECIMAL(38,4)) * COALESCE(r.rate, ft.rate), 4) AS DECIMAL(18,4)) AS debited_usd,
  k.status = 'SETTLED' AS is_revenue
FROM k ASOF LEFT JOIN exchange_rates r ON k.currency = r.currency AND k.created_at >= r.timestamp
LEFT JOIN first_tick ft ON ft.currency = k.currency
