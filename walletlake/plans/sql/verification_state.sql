-- One evidence row per user: documents, highest selfie score and denylist hit.
WITH d AS (
  SELECT user_id, COUNT(*) AS n_documents, COUNT(*) FILTER (WHERE status = 'ACCEPTED') AS n_accepted,
    MIN(created_at) AS first_submitted_at
  FROM identity_links WHERE kind = 'KYC_DOCUMENT' GROUP BY 1
), s AS (SELECT user_id, MAX(score) AS highest_selfie_score FROM identity_links WHERE kind = 'SELFIE_MATCH' GROUP BY 1),
h AS (
  SELECT DISTINCT i.user_id FROM identity_links i JOIN identity_links x ON x.kind = 'DENYLIST' AND x.removed_at IS NULL AND x.value = i.value
  WHERE i.kind IN ('DEVICE', 'INSTRUMENT', 'PHONE', 'EMAIL', 'KYC_DOCUMENT')
)
SELECT u.id AS user_id, u.tier, COALESCE(d.n_documents, 0) AS n_documents, COALESCE(d.n_accepted, 0) AS n_accepted,
  d.first_submitted_at, s.highest_selfie_score, h.user_id IS NOT NULL AS is_denylisted
FROM users u LEFT JOIN d ON d.user_id = u.id LEFT JOIN s ON s.user_id = u.id LEFT JOIN h ON h.user_id = u.id
