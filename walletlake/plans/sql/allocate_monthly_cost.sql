-- Monthly brokerage cost split evenly over the month's stock trades.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), tr AS (
  SELECT o.*, CAST(date_trunc('month', o.created_at) AS DATE) AS month, t.flat_fee_amount,
    COALESCE(t.flat_fee_currency, t.origin_currency) AS fee_ccy
  FROM lo o LEFT JOIN transfers t ON t.id = o.transfer_id
  WHERE o.product = 'STOCK_TRADE' AND o.status = 'SETTLED' AND o.reverse_transfer_id IS NULL
), v AS (
  SELECT tr.id, tr.month, CAST(ROUND(CAST(tr.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS vol,
    CAST(ROUND(CAST(tr.flat_fee_amount AS DECIMAL(38,4)) * COALESCE(r2.rate, f2.rate), 4) AS DECIMAL(18,4)) AS rev
  FROM tr ASOF LEFT JOIN exchange_rates r ON tr.currency = r.currency AND tr.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = tr.currency
  ASOF LEFT JOIN exchange_rates r2 ON tr.fee_ccy = r2.currency AND tr.created_at >= r2.timestamp
  LEFT JOIN first_tick f2 ON f2.currency = tr.fee_ccy
), m AS (
  SELECT month, greatest(0.004 * CAST(COALESCE(SUM(vol), 0) AS DOUBLE), 0.4 * CAST(COALESCE(SUM(rev), 0) AS DOUBLE), 10000.0) AS monthly_cost_usd,
    COUNT(*) AS n FROM v GROUP BY month
)
SELECT v.id AS operation_id, v.month, m.monthly_cost_usd, m.monthly_cost_usd / m.n AS cost_per_trade_usd
FROM v JOIN m USING (month)
