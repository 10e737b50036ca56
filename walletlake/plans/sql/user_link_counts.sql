-- Distinct devices, IPs, instruments, contacts, invitees and payment counterparties per user.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), l AS (
  SELECT user_id,
    COUNT(DISTINCT value) FILTER (WHERE kind = 'DEVICE') AS n_devices,
    COUNT(DISTINCT value) FILTER (WHERE kind = 'IP') AS n_ips,
    COUNT(DISTINCT value) FILTER (WHERE kind = 'INSTRUMENT') AS n_instruments,
    COUNT(DISTINCT value) FILTER (WHERE kind IN ('PHONE', 'EMAIL')) AS n_contacts,
    COUNT(DISTINCT other_user_id) FILTER (WHERE kind = 'REFERRAL') AS n_invitees
  FROM identity_links WHERE user_id IS NOT NULL GROUP BY user_id
), p AS (
  SELECT user_id AS u, counterparty_id AS o FROM lo WHERE product = 'PAYMENT' AND counterparty_id IS NOT NULL
  UNION ALL SELECT counterparty_id, user_id FROM lo WHERE product = 'PAYMENT' AND counterparty_id IS NOT NULL
), c AS (SELECT u AS user_id, COUNT(DISTINCT o) AS n_counterparties FROM p GROUP BY u)
SELECT COALESCE(l.user_id, c.user_id) AS user_id, COALESCE(n_devices, 0) AS n_devices, COALESCE(n_ips, 0) AS n_ips,
  COALESCE(n_instruments, 0) AS n_instruments, COALESCE(n_contacts, 0) AS n_contacts,
  COALESCE(n_invitees, 0) AS n_invitees, COALESCE(n_counterparties, 0) AS n_counterparties
FROM l FULL JOIN c ON c.user_id = l.user_id
