-- Card days of credits or debits, or months of debits, reaching fixed limits.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), c AS (SELECT * FROM latest WHERE status <> 'DECLINED'), p AS (
  SELECT 'CARD_DAILY_CREDIT' AS rule, user_id, CAST(timestamp AS DATE) AS period_start, 1000 AS lim, id, timestamp, amount FROM c WHERE entry_type = 'CREDIT'
  UNION ALL SELECT 'CARD_DAILY_DEBIT', user_id, CAST(timestamp AS DATE), 1000, id, timestamp, amount FROM c WHERE entry_type = 'DEBIT'
  UNION ALL SELECT 'CARD_MONTHLY_DEBIT', user_id, CAST(date_trunc('month', timestamp) AS DATE), 5000, id, timestamp, amount FROM c WHERE entry_type = 'DEBIT'
)
SELECT rule, user_id, MAX(timestamp) AS triggered_at, list_sort(list(id)) AS txn_ids, period_start,
  CAST(SUM(amount) AS DECIMAL(18,4)) AS total_usd
FROM p GROUP BY rule, user_id, period_start, lim HAVING SUM(amount) >= lim
