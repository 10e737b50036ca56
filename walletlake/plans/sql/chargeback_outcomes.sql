-- Chargebacks matched to operations by provider reference, with the effective status.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), cb AS (SELECT DISTINCT * FROM external_records WHERE type = 'CHARGEBACK')
SELECT cb.external_id, o.id AS operation_id, cb.status,
  CASE WHEN cb.status = 'declined' AND TIMESTAMPTZ '2024-07-01 00:00:00+00'
         >= to_timestamp(CAST(TRY_CAST(json_extract_string(cb.data, '$.due_date') AS DOUBLE) AS BIGINT)) + INTERVAL 45 DAY
       THEN 'won' ELSE cb.status END AS effective_status,
  to_timestamp(CAST(TRY_CAST(json_extract_string(cb.data, '$.due_date') AS DOUBLE) AS BIGINT)) AS due_date,
  CASE WHEN cb.provider = 'card_gw' THEN 'CARD' ELSE 'BANK' END AS channel
FROM cb LEFT JOIN lo o ON o.provider_reference = json_extract_string(cb.data, '$.flw_ref')
