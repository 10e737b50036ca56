-- One row per user with trimmed names, latest contacts, referrer and markers.
WITH ph AS (
  SELECT user_id, value FROM identity_links WHERE kind = 'PHONE'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1
), em AS (
  SELECT user_id, value FROM identity_links WHERE kind = 'EMAIL'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1
), rf AS (
  SELECT other_user_id, user_id FROM identity_links WHERE kind = 'REFERRAL'
  QUALIFY row_number() OVER (PARTITION BY other_user_id ORDER BY created_at, id) = 1
), bl AS (SELECT DISTINCT user_id FROM identity_links WHERE kind = 'FLAG' AND value = 'BLOCKED' AND removed_at IS NULL)
SELECT u.id AS user_id, trim(u.first_name) AS first_name, trim(u.last_name) AS last_name, u.tier,
  ph.value AS latest_phone, em.value AS latest_email, rf.user_id AS referrer_id,
  CASE WHEN rf.user_id IS NOT NULL THEN 'REFERRAL' ELSE 'UNKNOWN' END AS acquisition,
  bl.user_id IS NOT NULL AS is_blocked, COALESCE(u.is_deleted, false) AS is_deleted
FROM users u LEFT JOIN ph ON ph.user_id = u.id LEFT JOIN em ON em.user_id = u.id
LEFT JOIN rf ON rf.other_user_id = u.id LEFT JOIN bl ON bl.user_id = u.id
