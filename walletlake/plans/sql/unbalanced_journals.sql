-- One-currency journals whose postings don't cancel out.
WITH s AS (
  SELECT journal_id, MIN(currency) AS currency, SUM(amount) AS imbalance, COUNT(*) AS n_postings FROM ledger_entries
  WHERE is_deleted IS NOT TRUE GROUP BY 1 HAVING COUNT(DISTINCT currency) = 1 AND SUM(amount) <> 0
)
SELECT journal_id, j.type AS journal_type, currency, CAST(imbalance AS DECIMAL(18,4)) AS imbalance, n_postings FROM s LEFT JOIN journals j ON j.id = s.journal_id
