-- Running USD total of a sender's payments over the last seven days first exceeding 1000.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), pay AS (
  SELECT * FROM live WHERE is_deleted IS NOT TRUE AND product = 'PAYMENT' AND status = 'SETTLED'
), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), v AS (
  SELECT p.*, CAST(ROUND(CAST(p.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM pay p ASOF LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = p.currency
), w AS (
  SELECT user_id, id, created_at, COALESCE(ABS(usd), 0) AS a,
    SUM(COALESCE(ABS(usd), 0)) OVER (PARTITION BY user_id ORDER BY created_at, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t
  FROM v WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-06-23' AND DATE '2024-06-30'
), x AS (
  SELECT user_id, created_at, id, t FROM w WHERE t > 1000
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1
)
SELECT 'CUMULATIVE_SENT' AS rule, x.user_id, x.created_at AS triggered_at,
  list_sort(list(CAST(w.id AS VARCHAR))) AS txn_ids, CAST(x.t AS DECIMAL(18,4)) AS total_usd
FROM x JOIN w ON w.user_id = x.user_id AND (w.created_at < x.created_at OR (w.created_at = x.created_at AND w.id <= x.id))
GROUP BY x.user_id, x.created_at, x.t
