-- Balance per user and currency over all live postings, valued at the latest tick.
WITH last_tick AS (
  SELECT currency, arg_max(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), bal AS (
  SELECT user_id, currency, CAST(SUM(amount) AS DECIMAL(18,4)) AS balance
  FROM ledger_entries WHERE is_deleted IS NOT TRUE GROUP BY user_id, currency
)
SELECT b.user_id, b.currency, b.balance,
       CAST(ROUND(CAST(b.balance AS DECIMAL(38,4)) * l.rate, 4) AS DECIMAL(18,4)) AS balance_usd
FROM bal b LEFT JOIN last_tick l USING (currency)
