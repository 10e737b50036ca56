-- Card loads of one Monday-start week whose running USD total first reaches 500.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), loads AS (
  SELECT * FROM live WHERE is_deleted IS NOT TRUE AND product = 'CARD_LOAD' AND status = 'SETTLED'
), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), v AS (
  SELECT p.*, CAST(ROUND(CAST(p.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd,
    CAST(date_trunc('week', p.created_at) AS DATE) AS week_start
  FROM loads p ASOF LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = p.currency
), w AS (
  SELECT *, SUM(COALESCE(usd, 0)) OVER (PARTITION BY user_id, week_start ORDER BY created_at, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t FROM v
), x AS (
  SELECT * FROM w WHERE t >= 500
  QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY created_at, id) = 1
)
SELECT 'WEEKLY_CARD_LOAD' AS rule, x.user_id, x.created_at AS triggered_at,
  list_sort(list(CAST(w.id AS VARCHAR))) AS txn_ids, x.week_start, CAST(x.t AS DECIMAL(18,4)) AS total_usd
FROM x JOIN w ON w.user_id = x.user_id AND w.week_start = x.week_start
  AND (w.created_at < x.created_at OR (w.created_at = x.created_at AND w.id <= x.id))
GROUP BY x.user_id, x.created_at, x.week_start, x.t
