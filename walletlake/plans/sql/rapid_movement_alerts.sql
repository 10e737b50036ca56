-- User-days whose credits reach 1000 USD while debits are at least 90% of them.
WITH cp AS (
  SELECT * FROM ledger_entries WHERE is_deleted IS NOT TRUE AND amount <> 0 AND NOT starts_with(user_id, 'hse_')
), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), v AS (
  SELECT p.*, CAST(ROUND(CAST(p.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM cp p ASOF LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.timestamp >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = p.currency
), d AS (
  SELECT user_id, CAST(timestamp AS DATE) AS day, MAX(timestamp) AS triggered_at,
    list_sort(list(CAST(id AS VARCHAR))) AS txn_ids,
    CAST(SUM(CASE WHEN amount > 0 THEN usd END) AS DECIMAL(18,4)) AS credits_usd,
    CAST(SUM(CASE WHEN amount < 0 THEN ABS(usd) END) AS DECIMAL(18,4)) AS debits_usd
  FROM v GROUP BY 1, 2
)
SELECT 'RAPID_MOVEMENT' AS rule, user_id, triggered_at, txn_ids, day, credits_usd, debits_usd
FROM d WHERE credits_usd >= 1000 AND debits_usd >= 0.9 * credits_usd
