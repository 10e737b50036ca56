-- 90-day engagement per user: recency, counts and USD per bucket, price views, active marker.
WITH live AS (
  SELECT * FROM (SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) WHERE is_deleted IS NOT TRUE
), first_tick AS (SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), v AS (
  SELECT o.*, CAST(ROUND(CAST(o.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS usd
  FROM (SELECT * FROM live WHERE status = 'SETTLED' AND created_at >= TIMESTAMPTZ '2024-04-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') o
  ASOF LEFT JOIN exchange_rates r ON o.currency = r.currency AND o.created_at >= r.timestamp LEFT JOIN first_tick f ON f.currency = o.currency
), a AS (
  SELECT user_id, product, side, created_at, usd FROM v
  UNION ALL SELECT counterparty_id, product, side, created_at, usd FROM v WHERE product = 'PAYMENT' AND counterparty_id <> user_id
), b AS (
  SELECT *, CASE WHEN product IN ('AIRTIME', 'BILL', 'DATA') THEN 1 WHEN product = 'PAYMENT' THEN 2
    WHEN product IN ('STOCK_TRADE', 'CRYPTO_TRADE') AND side IN ('BUY', 'SELL') THEN 3 WHEN product IN ('DEPOSIT', 'CARD_LOAD') THEN 4 END AS k FROM a
), g AS (
  SELECT user_id, MAX(created_at) AS last_at, COUNT(*) FILTER (k = 1) AS n1, SUM(usd) FILTER (k = 1) AS s1, COUNT(*) FILTER (k = 2) AS n2, SUM(usd) FILTER (k = 2) AS s2,
    COUNT(*) FILTER (k = 3) AS n3, SUM(usd) FILTER (k = 3) AS s3, COUNT(*) FILTER (k = 4) AS n4, SUM(usd) FILTER (k = 4) AS s4 FROM b GROUP BY user_id
), pv AS (
  SELECT user_id, COUNT(*) AS price_views FROM (SELECT DISTINCT * FROM app_events)
  WHERE event_type = 'screen_view' AND json_extract_string(event_properties, '$.screen') = 'price' AND user_id IS NOT NULL
    AND client_event_time >= TIMESTAMPTZ '2024-04-02 00:00:00+00' AND client_event_time < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY user_id
)
SELECT u.id AS user_id, CAST(CASE WHEN last_at IS NULL THEN -1 ELSE floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(last_at)) / 86400000000.0) END AS INTEGER) AS recency_days,
  COALESCE(n1, 0) AS purchases_count, COALESCE(s1, 0) AS purchases_usd, COALESCE(n2, 0) AS p2p_count, COALESCE(s2, 0) AS p2p_usd,
  COALESCE(n3, 0) AS investments_count, COALESCE(s3, 0) AS investments_usd, COALESCE(n4, 0) AS deposits_count, COALESCE(s4, 0) AS deposits_usd,
  COALESCE(price_views, 0) AS price_views, last_at IS NOT NULL OR price_views IS NOT NULL AS is_active
FROM users u LEFT JOIN g ON g.user_id = u.id LEFT JOIN pv ON pv.user_id = u.id WHERE is_internal = false AND is_business = false
