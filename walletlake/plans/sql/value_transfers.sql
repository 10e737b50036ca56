-- Per-side rate by id, else nearest tick in the same hour, else latest tick before; corridor.
WITH la AS (SELECT * FROM assets WHERE is_deleted IS NOT TRUE), t AS (
  SELECT t.*, oa.type AS ot, da.type AS dt,
    COALESCE(
      (SELECT r.rate FROM exchange_rates r WHERE r.id = t.origin_rate_id),
      (SELECT r.rate FROM exchange_rates r WHERE r.currency = t.origin_currency
         AND date_trunc('hour', r.timestamp) = date_trunc('hour', t.created_at)
       ORDER BY abs(epoch_us(r.timestamp) - epoch_us(t.created_at)), r.timestamp LIMIT 1),
      (SELECT r.rate FROM exchange_rates r WHERE r.currency = t.origin_currency AND r.timestamp <= t.created_at
       ORDER BY r.timestamp DESC LIMIT 1)) AS origin_rate,
    COALESCE(
      (SELECT r.rate FROM exchange_rates r WHERE r.id = t.destination_rate_id),
      (SELECT r.rate FROM exchange_rates r WHERE r.currency = t.destination_currency
         AND date_trunc('hour', r.timestamp) = date_trunc('hour', t.created_at)
       ORDER BY abs(epoch_us(r.timestamp) - epoch_us(t.created_at)), r.timestamp LIMIT 1),
      (SELECT r.rate FROM exchange_rates r WHERE r.currency = t.destination_currency AND r.timestamp <= t.created_at
       ORDER BY r.timestamp DESC LIMIT 1)) AS destination_rate
  FROM transfers t JOIN la oa ON oa.id = t.origin_currency JOIN la da ON da.id = t.destination_currency
)
SELECT id AS transfer_id, origin_rate, destination_rate,
  CAST(ROUND(CAST(origin_amount AS DECIMAL(38,4)) * origin_rate, 4) AS DECIMAL(18,4)) AS origin_amount_usd,
  CAST(ROUND(CAST(destination_amount AS DECIMAL(38,4)) * destination_rate, 4) AS DECIMAL(18,4)) AS destination_amount_usd,
  CASE WHEN flat_fee_amount IS NOT NULL AND flat_fee_amount <> 0 THEN
    CAST(ROUND(CAST(flat_fee_amount AS DECIMAL(38,4)) * CASE WHEN flat_fee_currency = origin_currency THEN origin_rate ELSE destination_rate END, 4) AS DECIMAL(18,4)) END AS flat_fee_usd,
  CASE WHEN origin_currency = destination_currency THEN
         CASE ot WHEN 'FIAT' THEN 'LOCAL_FIAT' WHEN 'CRYPTO' THEN 'LOCAL_CRYPTO' ELSE 'LOCAL_OTHER' END
       WHEN ot = 'FIAT' AND dt = 'FIAT' THEN 'CROSS_BORDER_FIAT'
       WHEN (ot = 'CRYPTO' AND dt IN ('CRYPTO', 'FIAT')) OR (dt = 'CRYPTO' AND ot IN ('CRYPTO', 'FIAT')) THEN 'CRYPTO_TRADE'
       ELSE 'CROSS_BORDER_OTHER' END AS corridor
FROM t WHERE origin_rate IS NOT NULL AND destination_rate IS NOT NULL
