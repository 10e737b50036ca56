-- Ten or more distinct senders to one recipient within six hours; earliest per recipient-day.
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
), c AS (
  SELECT p.counterparty_id AS user_id, p.id, p.created_at,
    COUNT(DISTINCT q.user_id) AS n, list_sort(list(CAST(q.id AS VARCHAR))) AS txn_ids
  FROM v p JOIN v q ON q.counterparty_id = p.counterparty_id
    AND q.created_at BETWEEN p.created_at - INTERVAL 6 HOUR AND p.created_at
  GROUP BY 1, 2, 3
)
SELECT 'FAN_IN' AS rule, user_id, created_at AS triggered_at, txn_ids, n AS n_counterparties
FROM c WHERE n >= 10
QUALIFY row_number() OVER (PARTITION BY user_id, CAST(created_at AS DATE) ORDER BY created_at, id) = 1
