-- The other customer in a payment, merchant-order or reversal journal.
WITH cp AS (
  SELECT * FROM ledger_entries WHERE is_deleted IS NOT TRUE AND amount <> 0 AND NOT starts_with(user_id, 'hse_')
), p AS (
  SELECT cp.* FROM cp JOIN journals j ON j.id = cp.journal_id
  WHERE j.type IN ('P2P_PAYMENT', 'MERCHANT_ORDER', 'REVERSAL')
)
SELECT id AS ledger_entry_id, journal_id, user_id, amount,
  COALESCE(lag(user_id) OVER (PARTITION BY journal_id ORDER BY amount, id),
           lead(user_id) OVER (PARTITION BY journal_id ORDER BY amount, id)) AS counterparty_user_id
FROM p
