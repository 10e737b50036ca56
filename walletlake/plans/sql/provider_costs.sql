-- Provider cost of deposit and withdrawal attempts from the default tiered tariff.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), tariffs(provider, low_usd, high_usd, fixed_usd, pct, capped_pct, cap_usd) AS (
  VALUES ('card_gw', 0.0, 1e12, 0.30, 2.9, NULL, NULL),
         ('bank_xfer', 0.0, 1000.0, 0.50, NULL, 0.5, 100.0),
         ('bank_xfer', 1000.0, 1e12, 1.00, NULL, 0.5, 100.0),
         ('mm_alpha', 0.0, 100.0, 0.10, 1.0, NULL, NULL),
         ('mm_alpha', 100.0, 1e12, 0.25, 0.75, NULL, NULL),
         ('mm_beta', 0.0, 1e12, NULL, 1.5, 0.5, 25.0)
), o AS (
  SELECT o.id, o.provider, CAST(ROUND(CAST(o.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS DECIMAL(18,4)) AS amount_usd
  FROM (SELECT * FROM lo WHERE product IN ('DEPOSIT', 'WITHDRAWAL') AND provider_reference IS NOT NULL) o
  ASOF LEFT JOIN exchange_rates r ON o.currency = r.currency AND o.created_at >= r.timestamp
  LEFT JOIN first_tick f ON f.currency = o.currency
)
SELECT o.id AS operation_id, o.provider, o.amount_usd,
  CASE WHEN t.provider IS NOT NULL THEN
    COALESCE(CAST(t.fixed_usd AS DOUBLE), 0) + CAST(o.amount_usd AS DOUBLE) * COALESCE(CAST(t.pct AS DOUBLE), 0) / 100
    + COALESCE(least(CAST(o.amount_usd AS DOUBLE) * CAST(t.capped_pct AS DOUBLE) / 100, CAST(t.cap_usd AS DOUBLE)), 0) END AS cost_usd
FROM o LEFT JOIN tariffs t ON t.provider = o.provider
  AND CAST(o.amount_usd AS DOUBLE) >= t.low_usd AND CAST(o.amount_usd AS DOUBLE) < t.high_usd
