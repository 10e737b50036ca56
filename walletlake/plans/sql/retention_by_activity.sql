-- Per product: cohort users active at each 30-day age since signup.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), u AS (
  SELECT id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM users WHERE is_internal = false
), j AS (SELECT u.*, o.product, o.created_at AS used_at FROM u JOIN lo o ON o.user_id = u.id AND o.status = 'SETTLED'),
s AS (SELECT product, cohort_month, COUNT(DISTINCT id) AS cohort_size FROM j GROUP BY 1, 2),
a AS (
  SELECT product, cohort_month, CAST(floor((epoch_us(used_at) - epoch_us(created_at)) / (30 * 86400000000.0)) AS INTEGER) AS age,
    COUNT(DISTINCT id) AS active_users
  FROM j WHERE used_at >= created_at GROUP BY 1, 2, 3
)
SELECT a.product, a.cohort_month, a.age, s.cohort_size, a.active_users FROM a JOIN s USING (product, cohort_month)
