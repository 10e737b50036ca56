-- Onboarding duration, distinct IPs and the busiest of those IPs.
WITH e AS (SELECT * FROM app_events WHERE user_id IS NOT NULL), p AS (
  SELECT user_id, MIN(client_event_time) FILTER (WHERE event_type = 'signup_completed') AS fin,
    MIN(client_event_time) AS start
  FROM e GROUP BY user_id HAVING fin IS NOT NULL
), ipu AS (SELECT ip_address, COUNT(DISTINCT user_id) AS n FROM e WHERE ip_address IS NOT NULL GROUP BY 1),
oi AS (
  SELECT DISTINCT e.user_id, e.ip_address FROM e JOIN p USING (user_id)
  WHERE e.client_event_time <= p.fin AND e.ip_address IS NOT NULL
)
SELECT p.user_id, (epoch_us(p.fin) - epoch_us(p.start)) / 60000000.0 AS duration_minutes,
  COUNT(oi.ip_address) AS n_ips, COALESCE(MAX(ipu.n), 0) AS max_users_on_ip
FROM p LEFT JOIN oi USING (user_id) LEFT JOIN ipu ON ipu.ip_address = oi.ip_address
GROUP BY p.user_id, p.fin, p.start
