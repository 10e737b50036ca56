-- Mean days from each crypto inflow to the next strictly later outflow.
WITH cp AS (
  SELECT * FROM ledger_entries WHERE is_deleted IS NOT TRUE AND amount <> 0 AND NOT starts_with(user_id, 'hse_')
    AND currency IN ('BTC', 'ETH', 'USDC')
), p AS (
  SELECT i.user_id, i.currency, i.id, i.timestamp AS t_in, o.timestamp AS t_out
  FROM cp i JOIN cp o ON o.user_id = i.user_id AND o.currency = i.currency AND o.amount < 0 AND o.timestamp > i.timestamp
  WHERE i.amount > 0
  QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY o.timestamp, o.id) = 1
)
SELECT user_id, currency, AVG((epoch_us(t_out) - epoch_us(t_in)) / 86400000000.0) AS mean_days, COUNT(*) AS n_pairs
FROM p GROUP BY user_id, currency
