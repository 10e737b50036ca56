-- Absolute USD volume per claimed customer posting, raw and adjusted.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), cp AS (
  SELECT * FROM ledger_entries WHERE is_deleted IS NOT TRUE AND amount <> 0 AND NOT starts_with(user_id, 'hse_')
), claims AS (
  SELECT journal_id AS cj, 0 AS kind, id AS operation_id, product, status, reverse_transfer_id FROM lo
  UNION ALL
  SELECT t.journal_id, 1, o.id, o.product, o.status, o.reverse_transfer_id
  FROM lo o JOIN transfers t ON t.id = o.reverse_transfer_id
), c AS (
  SELECT cp.*, c.operation_id, c.product, c.status, c.reverse_transfer_id
  FROM cp JOIN claims c ON c.cj = cp.journal_id
  QUALIFY row_number() OVER (PARTITION BY cp.id ORDER BY c.kind, c.operation_id) = 1
), v AS (
  SELECT c.*, CAST(ROUND(CAST(abs(c.amount) AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS volume_usd
  FROM c ASOF LEFT JOIN exchange_rates r ON c.currency = r.currency AND c.timestamp >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = c.currency
)
SELECT id AS ledger_entry_id, operation_id, product, user_id, volume_usd,
  CAST(CASE WHEN status = 'SETTLED' AND reverse_transfer_id IS NULL
            AND NOT (product = 'CRYPTO_TRADE' AND currency NOT IN ('BTC', 'ETH', 'USDC')) THEN volume_usd ELSE 0 END AS DECIMAL(18,4)) AS adjusted_volume_usd
FROM v
