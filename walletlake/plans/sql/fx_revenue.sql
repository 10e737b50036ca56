-- FX fee revenue per settled cross-currency transfer.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), ops AS (
  SELECT * FROM lo WHERE status = 'SETTLED' AND reverse_transfer_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY id) = 1
), t AS (
  SELECT t.*, o.user_id AS op_user, o.counterparty_id AS op_cp,
    list_filter(t.quote.fees, lambda x: x.fee_type = 'FX')[1] AS fx
  FROM transfers t JOIN ops o ON o.transfer_id = t.id
  WHERE t.origin_currency <> t.destination_currency AND t.status = 'SETTLED'
), fee AS (
  SELECT *, CAST(COALESCE(fx.debited_amount, ROUND(exchange_rate_fee_percentage / 100 * origin_amount, 4)) AS DECIMAL(18,4)) AS fx_fee,
    CASE WHEN fx.user_role = 'RECIPIENT' THEN op_cp ELSE op_user END AS monetised_user_id
  FROM t
), fxr AS (
  SELECT fee.id AS transfer_id, fee.monetised_user_id, fee.origin_currency AS currency, fee.fx_fee,
    CAST(ROUND(CAST(fee.fx_fee AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS fx_fee_usd, fee.created_at
  FROM fee ASOF LEFT JOIN exchange_rates r ON fee.origin_currency = r.currency AND fee.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = fee.origin_currency
)
SELECT transfer_id, monetised_user_id, currency, fx_fee, fx_fee_usd FROM fxr
