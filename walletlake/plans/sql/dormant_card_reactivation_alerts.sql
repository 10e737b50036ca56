-- Card activity resuming after a gap of 120 days or more.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), c AS (SELECT * FROM latest WHERE status <> 'DECLINED'), g AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY card_id ORDER BY timestamp, id) AS prev_ts,
    lag(id) OVER (PARTITION BY card_id ORDER BY timestamp, id) AS prev_id
  FROM c
)
SELECT 'DORMANT_REACTIVATION' AS rule, user_id, timestamp AS triggered_at, [prev_id, id] AS txn_ids, card_id,
  CAST(floor((epoch_us(timestamp) - epoch_us(prev_ts)) / 86400000000) AS BIGINT) AS gap_days
FROM g WHERE prev_ts IS NOT NULL AND timestamp >= prev_ts + INTERVAL 120 DAY
