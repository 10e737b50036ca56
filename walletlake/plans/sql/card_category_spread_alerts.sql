-- Card spend debits in one day spanning five or more merchant categories and 200 USD.
WITH latest AS (
  SELECT * FROM card_transactions WHERE provider_transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_transaction_id ORDER BY timestamp DESC, id DESC) = 1
  UNION ALL SELECT * FROM card_transactions WHERE provider_transaction_id IS NULL
), c AS (SELECT * FROM latest WHERE status <> 'DECLINED')
SELECT 'CATEGORY_SPREAD' AS rule, user_id, MAX(timestamp) AS triggered_at, list_sort(list(id)) AS txn_ids,
  CAST(timestamp AS DATE) AS day, COUNT(DISTINCT json_extract_string(provider_details, '$.mcc_group')) AS n_categories,
  CAST(SUM(amount) AS DECIMAL(18,4)) AS total_usd
FROM c WHERE entry_type = 'DEBIT' AND type = 'SPEND'
GROUP BY user_id, CAST(timestamp AS DATE)
HAVING COUNT(DISTINCT json_extract_string(provider_details, '$.mcc_group')) >= 5 AND SUM(amount) >= 200
