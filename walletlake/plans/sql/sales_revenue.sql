-- Airtime, data and crypto-buy revenue of settled, unreversed operations.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), s AS (
  SELECT *, amount AS gross,
    CASE WHEN product = 'AIRTIME' THEN CAST(ROUND(CAST(amount AS DOUBLE) * COALESCE(TRY_CAST(json_extract_string(details, '$.discount_pct') AS DOUBLE), 0) / 100, 4) AS DECIMAL(18,4))
         ELSE CAST(0 AS DECIMAL(18,4)) END AS discount
  FROM lo WHERE status = 'SETTLED' AND reverse_transfer_id IS NULL
    AND (product IN ('AIRTIME', 'DATA') OR (product = 'CRYPTO_TRADE' AND side = 'BUY'))
), n AS (SELECT *, CAST(gross - discount AS DECIMAL(18,4)) AS net FROM s)
SELECT n.id AS operation_id, n.product AS stream, n.user_id, n.currency, n.gross, n.discount, n.net,
  CAST(ROUND(CAST(n.net AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS net_usd
FROM n ASOF LEFT JOIN exchange_rates r ON n.currency = r.currency AND n.created_at >= r.timestamp
LEFT JOIN first_tick f ON f.currency = n.currency
