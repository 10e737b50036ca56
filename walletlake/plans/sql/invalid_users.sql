-- Flagged invitees, flagged users and users with no settled activity after day 28.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), u AS (
  SELECT id, created_at FROM users WHERE is_internal = false AND is_deleted IS NOT TRUE
), fl AS (
  SELECT DISTINCT user_id FROM identity_links WHERE kind = 'FLAG' AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2024-07-01 00:00:00+00')
), inv AS (SELECT DISTINCT other_user_id AS user_id FROM identity_links WHERE kind = 'REFERRAL'), r AS (
  SELECT u.id AS user_id, concat_ws(',',
    CASE WHEN u.id IN (SELECT user_id FROM fl) AND u.id IN (SELECT user_id FROM inv) THEN 'FLAGGED_INVITEE' END,
    CASE WHEN u.id IN (SELECT user_id FROM fl) THEN 'FLAGGED' END,
    CASE WHEN u.created_at + INTERVAL 28 DAY <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT EXISTS (
      SELECT 1 FROM lo WHERE lo.user_id = u.id AND lo.status = 'SETTLED' AND lo.created_at >= u.created_at + INTERVAL 28 DAY)
      THEN 'NO_ACTIVITY_AFTER_DAY_28' END) AS reasons
  FROM u
)
SELECT user_id, reasons FROM r WHERE reasons <> ''
