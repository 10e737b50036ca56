-- Accounts joined by chains of shared devices or instruments, by the smallest user reachable.
WITH RECURSIVE held AS (
  SELECT DISTINCT user_id, kind, value FROM identity_links WHERE kind IN ('DEVICE', 'INSTRUMENT') AND user_id IS NOT NULL
), shared AS (
  SELECT kind, value, MIN(user_id) AS hub FROM held GROUP BY ALL HAVING COUNT(*) > 1
), edges AS (
  SELECT h.user_id AS a, s.hub AS b FROM held h JOIN shared s USING (kind, value)
), links AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges), reach AS (
  SELECT a AS user_id, a AS other FROM links UNION SELECT r.user_id, l.b FROM reach r JOIN links l ON r.other = l.a
), rings AS (SELECT user_id, MIN(other) AS ring_id FROM reach GROUP BY user_id), sizes AS (
  SELECT ring_id, COUNT(*) AS ring_size, COUNT(*) FILTER (WHERE user_id IN (
    SELECT user_id FROM identity_links WHERE kind = 'FLAG' AND removed_at IS NULL)) AS n_flagged
  FROM rings GROUP BY ring_id
), n AS (SELECT ring_id, COUNT(*) AS n_shared_values FROM shared JOIN rings ON hub = user_id GROUP BY ring_id)
SELECT user_id, ring_id, ring_size, n_shared_values, n_flagged FROM rings JOIN sizes USING (ring_id) JOIN n USING (ring_id)
