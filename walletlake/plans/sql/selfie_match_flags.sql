-- Users whose latest selfie match scores 0.92 or more.
SELECT user_id, other_user_id AS matched_user_id, score, created_at AS matched_at
FROM identity_links WHERE kind = 'SELFIE_MATCH'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, score DESC, id) = 1 AND score >= 0.92
