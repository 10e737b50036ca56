-- Cleared card spend per user and merchant category, with its share of the user's total.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), s AS (
  SELECT user_id, COALESCE(json_extract_string(provider_details, '$.mcc_group'), 'unknown') AS category,
    CAST(SUM(amount) AS DECIMAL(18,4)) AS spend_usd
  FROM latest WHERE type = 'SPEND' AND status = 'CLEARED' GROUP BY 1, 2
)
SELECT user_id, category, spend_usd, CAST(spend_usd AS DOUBLE) / SUM(CAST(spend_usd AS DOUBLE)) OVER (PARTITION BY user_id) AS share
FROM s
