-- Customer postings that no operation row claims by journal or reversal journal.
WITH cp AS (
  SELECT * FROM ledger_entries WHERE is_deleted IS NOT TRUE AND amount <> 0 AND NOT starts_with(user_id, 'hse_')
), claimed AS (
  SELECT journal_id FROM operations
  UNION SELECT journal_id FROM transfers WHERE id IN (SELECT reverse_transfer_id FROM operations)
)
SELECT id AS ledger_entry_id, journal_id, user_id, currency, amount, timestamp AS ledger_timestamp,
  'DEAD_END_LEDGER_ENTRY' AS transfer_type, CAST(NULL AS DECIMAL(18,10)) AS ledger_rate,
  CAST(NULL AS DECIMAL(18,4)) AS ledger_amount_in_usd
FROM cp WHERE journal_id NOT IN (SELECT journal_id FROM claimed WHERE journal_id IS NOT NULL)
