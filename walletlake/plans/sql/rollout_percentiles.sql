-- Rollout percentile by signup position.
SELECT id AS user_id, CAST(row_number() OVER (ORDER BY created_at, id) AS DOUBLE) / COUNT(*) OVER () AS percentile
FROM users WHERE is_internal = false
