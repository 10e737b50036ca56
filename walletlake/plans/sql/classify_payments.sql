-- House-account routing of live payments and payout reason from the note.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), p AS (SELECT * FROM lo WHERE product = 'PAYMENT')
SELECT id AS operation_id, user_id, counterparty_id,
  CASE WHEN starts_with(user_id, 'hse_') AND COALESCE(starts_with(counterparty_id, 'hse_'), false) THEN 'HOUSE_TO_HOUSE'
       WHEN COALESCE(starts_with(counterparty_id, 'hse_'), false) THEN 'TO_HOUSE'
       WHEN starts_with(user_id, 'hse_') THEN 'FROM_HOUSE' ELSE 'USER_TO_USER' END AS payment_class,
  CASE WHEN starts_with(user_id, 'hse_') AND NOT COALESCE(starts_with(counterparty_id, 'hse_'), false) THEN
    CASE WHEN contains(lower(trim(COALESCE(note, ''))), 'cashback') THEN 'CASHBACK'
         WHEN contains(lower(trim(COALESCE(note, ''))), 'referral') THEN 'REFERRAL'
         WHEN contains(lower(trim(COALESCE(note, ''))), 'activation') THEN 'ACTIVATION' ELSE 'OTHER' END END AS payout_reason
FROM p
