-- Name frequency among the last 24 hours' signups before 2024-06-28.
WITH r AS (
  SELECT id AS user_id, lower(trim(COALESCE(first_name, ''))) || ' ' || lower(trim(COALESCE(last_name, ''))) AS name_key
  FROM users WHERE is_internal = false
    AND created_at >= TIMESTAMPTZ '2024-06-27 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-06-28 00:00:00+00'
)
SELECT user_id, name_key, COUNT(*) OVER (PARTITION BY name_key) AS name_frequency FROM r
