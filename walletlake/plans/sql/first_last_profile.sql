-- First and latest OS, app version and IP per user (ties: the smaller value).
WITH e AS (
  SELECT user_id, client_event_time AS t, lower(trim(os_name)) AS os, app_version, ip_address AS ip
  FROM app_events WHERE user_id IS NOT NULL
)
SELECT user_id,
  arg_min(os, (t, os)) FILTER (WHERE os IS NOT NULL) AS first_os,
  arg_min(os, (-epoch_us(t), os)) FILTER (WHERE os IS NOT NULL) AS latest_os,
  arg_min(app_version, (t, app_version)) FILTER (WHERE app_version IS NOT NULL) AS first_app_version,
  arg_min(app_version, (-epoch_us(t), app_version)) FILTER (WHERE app_version IS NOT NULL) AS latest_app_version,
  arg_min(ip, (t, ip)) FILTER (WHERE ip IS NOT NULL) AS first_ip,
  arg_min(ip, (-epoch_us(t), ip)) FILTER (WHERE ip IS NOT NULL) AS latest_ip
FROM e GROUP BY user_id
