-- Cleared card fees as a revenue stream.
WITH first_tick AS (SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency)
SELECT c.id AS transaction_id, 'CARD_PROCESSING_FEES' AS stream, user_id AS monetised_user_id, c.currency, amount AS gross, 0 AS discount, amount AS net,
  CAST(ROUND(CAST(amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS net_usd
FROM (SELECT * FROM card_transactions WHERE type = 'FEE' AND entry_type = 'DEBIT' AND status = 'CLEARED') c
ASOF LEFT JOIN exchange_rates r ON c.currency = r.currency AND c.timestamp >= r.timestamp LEFT JOIN first_tick f ON f.currency = c.currency
