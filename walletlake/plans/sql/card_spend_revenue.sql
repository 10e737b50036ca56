-- Interchange revenue of 4.75% on each cleared card spend.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
)
SELECT id, user_id, CAST(timestamp AS DATE) AS spend_date,
  CAST(ROUND(CAST(amount AS DECIMAL(38,4)) * 0.0475, 4) AS DECIMAL(18,4)) AS revenue_usd
FROM latest WHERE type = 'SPEND' AND status = 'CLEARED'
