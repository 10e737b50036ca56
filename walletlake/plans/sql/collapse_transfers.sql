-- One row per transfer with customer postings: sender, receiver and totals.
WITH cp AS (
  SELECT * FROM ledger_entries WHERE is_deleted IS NOT TRUE AND amount <> 0 AND NOT starts_with(user_id, 'hse_')
), pu AS (
  SELECT journal_id, user_id, SUM(CASE WHEN amount < 0 THEN amount END) AS debit,
    SUM(CASE WHEN amount > 0 THEN amount END) AS credit FROM cp GROUP BY 1, 2
), s AS (
  SELECT journal_id, user_id FROM pu WHERE debit < 0
  QUALIFY row_number() OVER (PARTITION BY journal_id ORDER BY debit, user_id) = 1
), r AS (
  SELECT journal_id, user_id FROM pu WHERE credit > 0
  QUALIFY row_number() OVER (PARTITION BY journal_id ORDER BY credit DESC, user_id) = 1
), j AS (
  SELECT journal_id, CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(18,4)) AS debit_total,
    CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(18,4)) AS credit_total, COUNT(*) AS n_postings
  FROM cp GROUP BY 1
)
SELECT t.id AS transfer_id, j.journal_id, s.user_id AS sender_user_id, r.user_id AS receiver_user_id,
  j.debit_total, j.credit_total, j.n_postings
FROM transfers t JOIN j ON j.journal_id = t.journal_id
LEFT JOIN s ON s.journal_id = j.journal_id LEFT JOIN r ON r.journal_id = j.journal_id
