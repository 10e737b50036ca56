-- One row per user with a local balance column per live asset and USD totals by asset type.
WITH last_tick AS (
  SELECT currency, arg_max(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), bal AS (
  SELECT user_id, currency, SUM(amount) AS balance
  FROM ledger_entries WHERE is_deleted IS NOT TRUE GROUP BY user_id, currency
), v AS (
  SELECT b.user_id, b.currency, b.balance, a.type, a.id AS live_id,
         COALESCE(ROUND(CAST(b.balance AS DECIMAL(38,4)) * l.rate, 4), 0) AS usd
  FROM bal b LEFT JOIN last_tick l USING (currency)
  LEFT JOIN (SELECT * FROM assets WHERE is_deleted IS NOT TRUE) a ON a.id = b.currency
)
SELECT user_id,
  CAST(COALESCE(SUM(CASE WHEN currency = 'USD' THEN balance END), 0) AS DECIMAL(18,4)) AS usd,
  CAST(COALESCE(SUM(CASE WHEN currency = 'GBP' THEN balance END), 0) AS DECIMAL(18,4)) AS gbp,
  CAST(COALESCE(SUM(CASE WHEN currency = 'NGN' THEN balance END), 0) AS DECIMAL(18,4)) AS ngn,
  CAST(COALESCE(SUM(CASE WHEN currency = 'GHS' THEN balance END), 0) AS DECIMAL(18,4)) AS ghs,
  CAST(COALESCE(SUM(CASE WHEN currency = 'KES' THEN balance END), 0) AS DECIMAL(18,4)) AS kes,
  CAST(COALESCE(SUM(CASE WHEN currency = 'UGX' THEN balance END), 0) AS DECIMAL(18,4)) AS ugx,
  CAST(COALESCE(SUM(CASE WHEN currency = 'RWF' THEN balance END), 0) AS DECIMAL(18,4)) AS rwf,
  CAST(COALESCE(SUM(CASE WHEN currency = 'ZAR' THEN balance END), 0) AS DECIMAL(18,4)) AS zar,
  CAST(COALESCE(SUM(CASE WHEN currency = 'TZS' THEN balance END), 0) AS DECIMAL(18,4)) AS tzs,
  CAST(COALESCE(SUM(CASE WHEN currency = 'XOF' THEN balance END), 0) AS DECIMAL(18,4)) AS xof,
  CAST(COALESCE(SUM(CASE WHEN currency = 'BTC' THEN balance END), 0) AS DECIMAL(18,4)) AS btc,
  CAST(COALESCE(SUM(CASE WHEN currency = 'ETH' THEN balance END), 0) AS DECIMAL(18,4)) AS eth,
  CAST(COALESCE(SUM(CASE WHEN currency = 'USDC' THEN balance END), 0) AS DECIMAL(18,4)) AS usdc,
  CAST(COALESCE(SUM(CASE WHEN type = 'FIAT' AND live_id IS NOT NULL THEN usd END), 0) AS DECIMAL(18,4)) AS fiat_usd,
  CAST(COALESCE(SUM(CASE WHEN type = 'CRYPTO' AND live_id IS NOT NULL THEN usd END), 0) AS DECIMAL(18,4)) AS crypto_usd,
  CAST(COALESCE(SUM(CASE WHEN live_id IS NOT NULL THEN usd END), 0) AS DECIMAL(18,4)) AS total_usd
FROM v GROUP BY user_id
