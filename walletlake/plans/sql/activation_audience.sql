-- Recent base members who never loaded a card.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), base AS (SELECT id AS user_id, primary_currency AS currency, created_at FROM users
  WHERE is_internal = false AND is_deleted IS NOT TRUE AND primary_currency IS NOT NULL)
SELECT user_id, currency FROM base
WHERE created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND created_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - CASE WHEN currency IN ('NGN', 'UGX') THEN INTERVAL 7 DAY ELSE INTERVAL 30 DAY END
  AND user_id NOT IN (SELECT user_id FROM lo WHERE product = 'CARD_LOAD' AND status = 'SETTLED')
