-- Quartiles of minutes from signup completion to document submission by OS.
WITH e AS (SELECT * FROM app_events WHERE user_id IS NOT NULL), u AS (
  SELECT user_id,
    MIN(client_event_time) FILTER (WHERE event_type = 'signup_completed') AS c,
    MIN(client_event_time) FILTER (WHERE event_type = 'kyc_document_submitted') AS d,
    arg_min(lower(trim(os_name)), (client_event_time, lower(trim(os_name)))) FILTER (WHERE os_name IS NOT NULL) AS os
  FROM e GROUP BY user_id
), v AS (SELECT os, (epoch_us(d) - epoch_us(c)) / 60000000.0 AS m FROM u WHERE (epoch_us(d) - epoch_us(c)) > 0)
SELECT os, COUNT(*) AS n_users, quantile_cont(m, 0.25) AS p25_minutes, quantile_cont(m, 0.5) AS p50_minutes,
  quantile_cont(m, 0.75) AS p75_minutes
FROM v GROUP BY os
