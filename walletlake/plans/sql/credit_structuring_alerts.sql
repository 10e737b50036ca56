-- Small card credits adding up to 100 USD within 30 days; first crossing per user.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), c AS (SELECT * FROM latest WHERE status <> 'DECLINED'), s AS (
  SELECT * FROM c WHERE entry_type = 'CREDIT' AND amount BETWEEN 1 AND 10
), w AS (
  SELECT a.user_id, a.id, a.timestamp, SUM(b.amount) AS total, list_sort(list(b.id)) AS txn_ids
  FROM s a JOIN s b ON b.user_id = a.user_id
    AND b.timestamp > a.timestamp - INTERVAL 30 DAY AND b.timestamp <= a.timestamp
  GROUP BY 1, 2, 3
)
SELECT 'CREDIT_STRUCTURING' AS rule, user_id, timestamp AS triggered_at, txn_ids,
  CAST(total AS DECIMAL(18,4)) AS total_usd
FROM w WHERE total >= 100
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp, id) = 1
