-- Users alerted by each weekly sending limit, and reported users caught or missed.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), first_tick AS (SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency), paid AS (
  SELECT o.user_id, o.created_at, COALESCE(ROUND(CAST(o.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4), 0) AS usd
  FROM (SELECT * FROM live WHERE is_deleted IS NOT TRUE AND product = 'PAYMENT' AND status = 'SETTLED') o
  ASOF LEFT JOIN exchange_rates r ON o.currency = r.currency AND o.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = o.currency
), weekly AS (
  SELECT user_id, SUM(usd) OVER (PARTITION BY user_id ORDER BY created_at RANGE BETWEEN INTERVAL 604799999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS total FROM paid
), reviews AS (
  SELECT user_id, unnest(from_json(json_extract(feedback, '$.case.reviews'), '["json"]')) AS r FROM case_feedback WHERE json_valid(feedback)
), decisions AS (
  SELECT user_id, unnest(from_json(json_extract(r, '$.decisions'), '["json"]')) AS d FROM reviews WHERE r->>'status' = 'completed'
), reported AS (SELECT DISTINCT user_id FROM decisions WHERE d->>'choice_name' = 'file_report'),
alerted AS (SELECT DISTINCT limit_usd, user_id FROM weekly, (VALUES (250), (500), (1000), (2000), (4000)) l(limit_usd) WHERE total > limit_usd)
SELECT limit_usd, (SELECT COUNT(*) FROM alerted a WHERE a.limit_usd = l.limit_usd) AS n_alerted,
  (SELECT COUNT(*) FROM alerted a SEMI JOIN reported USING (user_id) WHERE a.limit_usd = l.limit_usd) AS n_caught,
  (SELECT COUNT(*) FROM reported r WHERE r.user_id NOT IN (SELECT user_id FROM alerted a WHERE a.limit_usd = l.limit_usd)) AS n_missed
FROM (VALUES (250), (500), (1000), (2000), (4000)) l(limit_usd)
