-- First row where a user's signed running card balance reaches 2000 USD.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), c AS (SELECT * FROM latest WHERE status <> 'DECLINED'), b AS (
  SELECT *, SUM(CASE WHEN entry_type = 'CREDIT' THEN amount WHEN entry_type = 'DEBIT' THEN -amount ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY timestamp, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
  FROM c
)
SELECT 'CARD_BALANCE_BREACH' AS rule, user_id, timestamp AS triggered_at, [id] AS txn_ids,
  CAST(bal AS DECIMAL(18,4)) AS balance_usd
FROM b WHERE bal >= 2000
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp, id) = 1
