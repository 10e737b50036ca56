-- Market-rate valuation for currencies with a market series, official as-of value otherwise.
WITH m AS (
  SELECT currency, rate_date, arg_max(rate, published_at) AS rate FROM daily_rates GROUP BY 1, 2
), mc AS (SELECT DISTINCT currency FROM daily_rates), v AS (
  SELECT t.id, t.origin_currency, t.origin_amount, t.destination_currency, t.destination_amount, t.created_at,
    ro.rate AS o_off, rd.rate AS d_off
  FROM transfers t
  ASOF LEFT JOIN exchange_rates ro ON ro.currency = t.origin_currency AND t.created_at >= ro.timestamp
  ASOF LEFT JOIN exchange_rates rd ON rd.currency = t.destination_currency AND t.created_at >= rd.timestamp
)
SELECT v.id AS transfer_id,
  CAST(ROUND(CASE WHEN v.origin_currency IN (SELECT currency FROM mc) THEN CAST(v.origin_amount AS DOUBLE) / CAST(mo.rate AS DOUBLE)
                  ELSE CAST(CAST(v.origin_amount AS DECIMAL(38,4)) * v.o_off AS DOUBLE) END, 4) AS DECIMAL(18,4)) AS origin_parallel_usd,
  CAST(ROUND(CASE WHEN v.destination_currency IN (SELECT currency FROM mc) THEN CAST(v.destination_amount AS DOUBLE) / CAST(md.rate AS DOUBLE)
                  ELSE CAST(CAST(v.destination_amount AS DECIMAL(38,4)) * v.d_off AS DOUBLE) END, 4) AS DECIMAL(18,4)) AS destination_parallel_usd
FROM v
LEFT JOIN m mo ON mo.currency = v.origin_currency AND mo.rate_date = CAST(v.created_at AS DATE)
LEFT JOIN m md ON md.currency = v.destination_currency AND md.rate_date = CAST(v.created_at AS DATE)
