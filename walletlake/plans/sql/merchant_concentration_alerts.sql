-- Twenty or more spend debits at one merchant in a week totalling 500 USD.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), c AS (SELECT * FROM latest WHERE status <> 'DECLINED'), g AS (
  SELECT user_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
    json_extract_string(provider_details, '$.merchant_name') AS merchant,
    COUNT(*) AS n, SUM(amount) AS total, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts,
    list_sort(list(id)) AS txn_ids
  FROM c WHERE entry_type = 'DEBIT' AND type = 'SPEND'
    AND json_extract_string(provider_details, '$.merchant_name') IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT 'MERCHANT_CONCENTRATION' AS rule, user_id, last_ts AS triggered_at, txn_ids, week_start, merchant,
  CAST(total AS DECIMAL(18,4)) AS total_usd
FROM g WHERE n >= 20 AND total >= 500
QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY first_ts, merchant) = 1
