-- Monthly app-use flags for the 12 calendar months after the signup month.
WITH u AS (SELECT id AS user_id, CAST(date_trunc('month', created_at) AS DATE) AS signup_month FROM users WHERE is_internal = false),
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', client_event_time) AS DATE) AS m FROM app_events WHERE user_id IS NOT NULL),
k AS (SELECT u.user_id, u.signup_month, date_diff('month', u.signup_month, m.m) AS k FROM u LEFT JOIN m USING (user_id))
SELECT user_id, signup_month,
  MAX(CASE WHEN k = 1 THEN 1 ELSE 0 END)::INT AS m1, MAX(CASE WHEN k = 2 THEN 1 ELSE 0 END)::INT AS m2,
  MAX(CASE WHEN k = 3 THEN 1 ELSE 0 END)::INT AS m3, MAX(CASE WHEN k = 4 THEN 1 ELSE 0 END)::INT AS m4,
  MAX(CASE WHEN k = 5 THEN 1 ELSE 0 END)::INT AS m5, MAX(CASE WHEN k = 6 THEN 1 ELSE 0 END)::INT AS m6,
  MAX(CASE WHEN k = 7 THEN 1 ELSE 0 END)::INT AS m7, MAX(CASE WHEN k = 8 THEN 1 ELSE 0 END)::INT AS m8,
  MAX(CASE WHEN k = 9 THEN 1 ELSE 0 END)::INT AS m9, MAX(CASE WHEN k = 10 THEN 1 ELSE 0 END)::INT AS m10,
  MAX(CASE WHEN k = 11 THEN 1 ELSE 0 END)::INT AS m11, MAX(CASE WHEN k = 12 THEN 1 ELSE 0 END)::INT AS m12
FROM k GROUP BY user_id, signup_month
