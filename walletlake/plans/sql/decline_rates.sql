-- Failed and total transfers per day, origin currency, product and provider.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), o AS (SELECT * FROM lo QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY id) = 1)
SELECT CAST(t.created_at AS DATE) AS day, t.origin_currency, o.product, o.provider, COUNT(*) AS n_total,
  COUNT(*) FILTER (WHERE t.status = 'FAILED') AS n_failed,
  COUNT(*) FILTER (WHERE t.status = 'FAILED') / COUNT(*) AS failure_rate
FROM transfers t JOIN o ON o.transfer_id = t.id GROUP BY ALL
