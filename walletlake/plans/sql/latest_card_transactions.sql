-- Latest row per issuer transaction id; rows without one all stay.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
)
SELECT id, provider_transaction_id, user_id, card_id, timestamp, type, entry_type, status,
  CAST(amount AS DECIMAL(18,4)) AS amount_usd, status = 'CLEARED' AS is_cleared
FROM latest
