-- Settled invitees beyond the third of one referrer on one device.
WITH r AS (
  SELECT user_id AS referrer_id, other_user_id AS invitee_id, MIN(created_at) AS at
  FROM identity_links WHERE kind = 'REFERRAL' AND status = 'SETTLED' GROUP BY 1, 2
), d AS (SELECT DISTINCT user_id, value FROM identity_links WHERE kind = 'DEVICE'), x AS (
  SELECT r.referrer_id, d.value AS device_id, r.invitee_id,
    CAST(row_number() OVER (PARTITION BY r.referrer_id, d.value ORDER BY r.at, r.invitee_id) AS INTEGER) AS rank
  FROM r JOIN d ON d.user_id = r.invitee_id
)
SELECT * FROM x WHERE rank > 3
