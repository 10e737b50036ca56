-- Balance 24 hours before the cut-off and at the cut-off per user and currency.
SELECT user_id, currency,
  CAST(COALESCE(SUM(CASE WHEN timestamp < TIMESTAMPTZ '2024-06-30 00:00:00+00' THEN amount END), 0) AS DECIMAL(18,4)) AS opening,
  CAST(SUM(amount) AS DECIMAL(18,4)) AS closing,
  CAST(SUM(amount) - COALESCE(SUM(CASE WHEN timestamp < TIMESTAMPTZ '2024-06-30 00:00:00+00' THEN amount END), 0) AS DECIMAL(18,4)) AS change
FROM ledger_entries
WHERE is_deleted IS NOT TRUE AND timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY user_id, currency
