-- Statement lines in the user's primary currency with a running balance.
WITH cp AS (
  SELECT * FROM ledger_entries
  WHERE is_deleted IS NOT TRUE AND amount <> 0 AND NOT starts_with(user_id, 'hse_')
), live AS (
  SELECT * FROM operations
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), jp AS (
  SELECT journal_id, min(product) AS product FROM live WHERE is_deleted IS NOT TRUE GROUP BY 1
), rj AS (
  SELECT DISTINCT journal_id FROM transfers
  WHERE id IN (SELECT reverse_transfer_id FROM operations WHERE reverse_transfer_id IS NOT NULL)
), s AS (
  SELECT cp.*, COALESCE(jp.product, CASE WHEN rj.journal_id IS NOT NULL THEN 'REVERSAL' END, 'ADJUSTMENT') AS description
  FROM cp JOIN users u ON u.id = cp.user_id AND u.primary_currency = cp.currency
  LEFT JOIN jp ON jp.journal_id = cp.journal_id
  LEFT JOIN rj ON rj.journal_id = cp.journal_id
)
SELECT id AS ledger_entry_id, user_id, timestamp, description,
  CAST(ROUND(CASE WHEN amount > 0 THEN amount ELSE 0 END, 2) AS DECIMAL(18,2)) AS inflow,
  CAST(ROUND(CASE WHEN amount < 0 THEN -amount ELSE 0 END, 2) AS DECIMAL(18,2)) AS outflow,
  CAST(ROUND(SUM(amount) OVER (PARTITION BY user_id ORDER BY timestamp
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(18,2)) AS running_balance
FROM s
