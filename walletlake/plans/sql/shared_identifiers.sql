-- Users sharing a device or instrument, counted with the plain self-join.
WITH i AS (
  SELECT DISTINCT user_id, kind, value FROM identity_links WHERE kind IN ('DEVICE', 'INSTRUMENT') AND user_id IS NOT NULL
)
SELECT a.user_id, a.kind, COUNT(DISTINCT b.user_id) AS n_other_users, COUNT(DISTINCT a.value) AS n_shared_values
FROM i a JOIN i b ON a.kind = b.kind AND a.value = b.value AND a.user_id <> b.user_id
GROUP BY a.user_id, a.kind
