-- Payment received then a buy of similar value, or a sale then a payment sent, within a day.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), o AS (
  SELECT * FROM live WHERE is_deleted IS NOT TRUE AND status = 'SETTLED' AND product IN ('PAYMENT', 'STOCK_TRADE', 'CRYPTO_TRADE')
), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), v AS (
  SELECT p.*, CAST(ROUND(CAST(p.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM o p ASOF LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = p.currency
), pay AS (SELECT * FROM v WHERE product = 'PAYMENT'), tr AS (SELECT * FROM v WHERE product <> 'PAYMENT')
SELECT 'P2P_THEN_BUY' AS rule, p.counterparty_id AS user_id, t.created_at AS triggered_at,
  [CAST(p.id AS VARCHAR), CAST(t.id AS VARCHAR)] AS txn_ids
FROM pay p JOIN tr t ON t.user_id = p.counterparty_id AND t.side = 'BUY' AND t.currency = p.currency
  AND t.created_at >= p.created_at AND CAST(t.created_at AS DATE) - CAST(p.created_at AS DATE) <= 1
  AND t.amount BETWEEN 0.8 * p.amount AND 1.25 * p.amount AND t.usd >= 100
UNION ALL
SELECT 'SELL_THEN_P2P', t.user_id, p.created_at, [CAST(t.id AS VARCHAR), CAST(p.id AS VARCHAR)]
FROM tr t JOIN pay p ON p.user_id = t.user_id AND t.side = 'SELL' AND t.currency = p.currency
  AND p.created_at >= t.created_at AND CAST(p.created_at AS DATE) - CAST(t.created_at AS DATE) <= 1
  AND t.amount BETWEEN 0.8 * p.amount AND 1.25 * p.amount AND t.usd >= 100
