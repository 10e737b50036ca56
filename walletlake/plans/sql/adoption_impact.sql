-- Stock traders' trades and other settled activity before and after the first trade.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), s AS (SELECT * FROM lo WHERE status = 'SETTLED'), f AS (
  SELECT user_id, MIN(created_at) AS first_trade_at, COUNT(*) AS n_trades FROM s WHERE product = 'STOCK_TRADE' GROUP BY 1
)
SELECT f.user_id, f.first_trade_at, f.n_trades,
  COUNT(*) FILTER (WHERE s.product <> 'STOCK_TRADE' AND s.created_at < f.first_trade_at) AS other_before,
  COUNT(*) FILTER (WHERE s.product <> 'STOCK_TRADE' AND s.created_at > f.first_trade_at) AS other_after
FROM f JOIN s USING (user_id) GROUP BY f.user_id, f.first_trade_at, f.n_trades
