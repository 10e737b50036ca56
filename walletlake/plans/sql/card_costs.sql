-- Issuer cost per card transaction: first use, first of month, decline and per-transaction fees.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY timestamp, id) AS rn_card,
    row_number() OVER (PARTITION BY card_id, date_trunc('month', timestamp) ORDER BY timestamp, id) AS rn_month
  FROM latest
)
SELECT id, card_id, timestamp,
  CAST(0.035 + CASE WHEN rn_card = 1 THEN 0.25 ELSE 0 END + CASE WHEN rn_month = 1 THEN 0.10 ELSE 0 END
       + CASE WHEN type = 'DECLINE' THEN 0.45 ELSE 0 END AS DECIMAL(18,4)) AS cost_usd
FROM r
