-- Opening balance, movements by journal type, revaluation and closing balance per month and currency.
WITH first_tick AS (SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency), p AS (
  SELECT e.currency, e.timestamp, e.amount, COALESCE(j.type, 'UNKNOWN') AS line, ROUND(CAST(e.amount AS DECIMAL(38,4)) * COALESCE(r.rate, f.rate), 4) AS usd
  FROM (SELECT * FROM ledger_entries WHERE is_deleted IS NOT TRUE AND NOT starts_with(user_id, 'hse_')) e
  LEFT JOIN journals j ON j.id = e.journal_id LEFT JOIN first_tick f ON f.currency = e.currency
  ASOF LEFT JOIN exchange_rates r ON e.currency = r.currency AND e.timestamp >= r.timestamp
), m AS (
  SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
), b AS (
  SELECT month, currency, CAST(month AS TIMESTAMP) AT TIME ZONE 'UTC' AS a, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS z,
    COALESCE(SUM(amount) FILTER (WHERE timestamp < CAST(month AS TIMESTAMP) AT TIME ZONE 'UTC'), 0) AS opening, SUM(amount) AS closing,
    COALESCE(SUM(usd) FILTER (WHERE timestamp >= CAST(month AS TIMESTAMP) AT TIME ZONE 'UTC'), 0) AS moved
  FROM m JOIN p ON p.timestamp < CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' GROUP BY ALL
), v AS (
  SELECT b.*, ROUND(CAST(opening AS DECIMAL(24,4)) * COALESCE(o.rate, f.rate), 4) AS opening_usd, ROUND(CAST(closing AS DECIMAL(24,4)) * COALESCE(c.rate, f.rate), 4) AS closing_usd
  FROM b LEFT JOIN first_tick f ON f.currency = b.currency ASOF LEFT JOIN exchange_rates o ON o.currency = b.currency AND b.a > o.timestamp
  ASOF LEFT JOIN exchange_rates c ON c.currency = b.currency AND b.z > c.timestamp
)
SELECT month, currency, 'OPENING' AS line, opening AS amount, opening_usd AS amount_usd FROM v
UNION ALL SELECT month, currency, 'CLOSING', closing, closing_usd FROM v
UNION ALL SELECT month, currency, 'REVALUATION', 0, closing_usd - opening_usd - moved FROM v
UNION ALL SELECT CAST(date_trunc('month', timestamp) AS DATE), currency, line, SUM(amount), SUM(usd) FROM p WHERE timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY ALL
