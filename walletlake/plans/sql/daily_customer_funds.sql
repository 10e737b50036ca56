-- Closing balances of all customers on every day, summed per currency.
WITH p AS (SELECT user_id, currency, CAST(timestamp AS DATE) AS day, amount FROM ledger_entries WHERE is_deleted IS NOT TRUE AND NOT starts_with(user_id, 'hse_')
), d AS (
  SELECT currency, CAST(unnest(generate_series(MIN(day), DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM p GROUP BY 1
), n AS (SELECT user_id, currency, day, SUM(amount) AS net FROM p GROUP BY 1, 2, 3
), b AS (
  SELECT d.currency, d.day, n.user_id, SUM(n.net) AS balance FROM d JOIN n ON n.currency = d.currency AND n.day <= d.day GROUP BY 1, 2, 3
), f AS (
  SELECT day, currency, SUM(GREATEST(balance, 0)) AS owed, SUM(LEAST(balance, 0)) AS overdrawn, COUNT(*) FILTER (WHERE balance > 0) AS n_customers,
    CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 1 DAY AS night FROM b GROUP BY 1, 2
), first_tick AS (SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency)
SELECT day, f.currency, owed, overdrawn, n_customers, CAST(owed AS DOUBLE) * CAST(COALESCE(r.rate, t.rate) AS DOUBLE) AS owed_usd
FROM f ASOF LEFT JOIN exchange_rates r ON f.currency = r.currency AND f.night > r.timestamp LEFT JOIN first_tick t ON t.currency = f.currency
