-- First payment from abroad within the week at which a recipient's total exceeds the currency's limit.
WITH live AS (
  SELECT * FROM (SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) WHERE is_deleted IS NOT TRUE
), lim(currency, most) AS (VALUES ('NGN', 435048.34), ('UGX', 10221266.36), ('TZS', 1476.31), ('GHS', 60000), ('RWF', 100000), ('ZAR', 1041)
), p AS (
  SELECT o.id, o.counterparty_id AS user_id, t.destination_currency AS currency, o.created_at, most,
    SUM(t.destination_amount) OVER (PARTITION BY o.counterparty_id, t.destination_currency ORDER BY o.created_at, o.id ROWS UNBOUNDED PRECEDING) AS total,
    list(o.id) OVER (PARTITION BY o.counterparty_id, t.destination_currency ORDER BY o.created_at, o.id ROWS UNBOUNDED PRECEDING) AS txn_ids
  FROM live o JOIN transfers t ON t.id = o.transfer_id JOIN lim ON lim.currency = t.destination_currency
  WHERE product = 'PAYMENT' AND o.status = 'SETTLED' AND counterparty_id IS NOT NULL AND (origin_currency <> destination_currency OR destination_currency = 'ZAR')
    AND CAST(o.created_at AS DATE) BETWEEN DATE '2024-06-23' AND DATE '2024-06-30'
)
SELECT 'CUMULATIVE_RECEIVED' AS rule, user_id, currency, created_at AS triggered_at, txn_ids, total FROM p WHERE total > most
QUALIFY row_number() OVER (PARTITION BY user_id, currency ORDER BY created_at, id) = 1
