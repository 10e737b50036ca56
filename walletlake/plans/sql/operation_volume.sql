-- Debit plus credit USD volume of each live operation's own journal.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), cp AS (
  SELECT * FROM ledger_entries WHERE is_deleted IS NOT TRUE AND amount <> 0 AND NOT starts_with(user_id, 'hse_')
), p AS (
  SELECT cp.*, o.id AS operation_id, o.product FROM cp JOIN lo o ON o.journal_id = cp.journal_id
), v AS (
  SELECT p.*, CAST(ROUND(CAST(p.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM p ASOF LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.timestamp >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = p.currency
)
SELECT operation_id, product,
  CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN abs(usd) END), 0) AS DECIMAL(18,4)) AS debit_volume_usd,
  CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN abs(usd) END), 0) AS DECIMAL(18,4)) AS credit_volume_usd,
  CAST(COALESCE(SUM(abs(usd)), 0) AS DECIMAL(18,4)) AS total_volume_usd
FROM v GROUP BY operation_id, product
