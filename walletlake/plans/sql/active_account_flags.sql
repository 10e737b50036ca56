-- Active account flags per user at the cut-off.
SELECT user_id, list_sort(list(DISTINCT value)) AS flags, COUNT(DISTINCT value) AS n_flags,
  list_contains(list(DISTINCT value), 'BLOCKED') AS is_blocked
FROM identity_links
WHERE kind = 'FLAG' AND user_id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2024-07-01 00:00:00+00')
GROUP BY user_id
