-- Ten or more distinct recipients of one sender within six hours; earliest per sender and day.
WITH live AS (
  SELECT * FROM (SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) WHERE is_deleted IS NOT TRUE
), p AS (
  SELECT id, user_id, counterparty_id AS r, created_at FROM live WHERE product = 'PAYMENT' AND status = 'SETTLED' AND counterparty_id IS NOT NULL
  UNION ALL SELECT id, sender_id, recipient_id, created_at FROM payment_invitations WHERE status = 'SETTLED' AND is_deleted IS NOT TRUE AND recipient_id IS NOT NULL
), w AS (
  SELECT p.id, p.user_id, p.created_at, COUNT(DISTINCT q.r) AS n, list_sort(list(q.id)) AS txn_ids
  FROM p JOIN p q ON q.user_id = p.user_id AND q.created_at BETWEEN p.created_at - INTERVAL 6 HOUR AND p.created_at GROUP BY 1, 2, 3
)
SELECT 'FAN_OUT' AS rule, user_id, created_at AS triggered_at, txn_ids, n AS n_recipients FROM w WHERE n >= 10
QUALIFY row_number() OVER (PARTITION BY user_id, CAST(created_at AS DATE) ORDER BY created_at, id) = 1
