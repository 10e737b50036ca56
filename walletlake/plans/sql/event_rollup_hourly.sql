-- Hourly app-event counts by type, normalised OS and app version; exact copies once.
WITH e AS (SELECT DISTINCT * FROM app_events)
SELECT date_trunc('hour', client_event_time) AS hour, event_type, lower(trim(os_name)) AS os, app_version,
  COUNT(*) AS n_events, COUNT(DISTINCT user_id) AS n_users
FROM e GROUP BY ALL
