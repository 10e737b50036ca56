-- Monthly cohorts by currency with active users per 30-day age, zero-filled.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), u AS (
  SELECT id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, primary_currency AS currency
  FROM users WHERE is_internal = false
), s AS (SELECT cohort_month, currency, COUNT(*) AS cohort_size FROM u GROUP BY 1, 2), g AS (
  SELECT s.*, CAST(a AS INTEGER) AS age FROM s,
    range(0, CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(CAST(s.cohort_month AS TIMESTAMPTZ))) / (30 * 86400000000.0)) AS BIGINT) + 1) t(a)
), act AS (
  SELECT u.cohort_month, u.currency, CAST(floor((epoch_us(o.created_at) - epoch_us(u.created_at)) / (30 * 86400000000.0)) AS INTEGER) AS age,
    COUNT(DISTINCT u.id) AS active_users
  FROM u JOIN lo o ON o.user_id = u.id AND o.status = 'SETTLED' AND o.created_at >= u.created_at
  GROUP BY 1, 2, 3
)
SELECT g.cohort_month, g.currency, g.age, g.cohort_size, COALESCE(act.active_users, 0) AS active_users
FROM g LEFT JOIN act ON act.cohort_month = g.cohort_month AND act.currency IS NOT DISTINCT FROM g.currency AND act.age = g.age
