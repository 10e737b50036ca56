-- A user's daily trades at least 25% above the trailing 7-day trades per active trader.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), t AS (
  SELECT * FROM live WHERE is_deleted IS NOT TRUE AND product IN ('STOCK_TRADE', 'CRYPTO_TRADE') AND status = 'SETTLED'
), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), v AS (
  SELECT p.*, CAST(ROUND(CAST(p.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM t p ASOF LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = p.currency
), ud AS (
  SELECT user_id, CAST(created_at AS DATE) AS day, COUNT(*) AS n_trades, CAST(SUM(usd) AS DECIMAL(18,4)) AS total_usd,
    MAX(created_at) AS triggered_at, list_sort(list(CAST(id AS VARCHAR))) AS txn_ids
  FROM v GROUP BY 1, 2
), days AS (SELECT DISTINCT day FROM ud), b AS (
  SELECT d.day, CAST(SUM(u.n_trades) AS DOUBLE) / COUNT(DISTINCT u.user_id) AS baseline
  FROM days d JOIN ud u ON u.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY d.day
)
SELECT 'TRADE_PEER_OUTLIER' AS rule, ud.user_id, ud.triggered_at, ud.txn_ids, ud.day, ud.n_trades, b.baseline, ud.total_usd
FROM ud JOIN b USING (day) WHERE ud.n_trades >= 1.25 * b.baseline AND ud.total_usd >= 500
