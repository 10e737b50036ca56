-- Provider records paired with live operations through any of three reference keys.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), recs AS (SELECT * FROM external_records WHERE type <> 'CHARGEBACK'), intl AS (SELECT * FROM lo), rk AS (
  SELECT external_id, 'REF' AS k, json_extract_string(data, '$.reference') AS v FROM recs
  UNION ALL SELECT external_id, 'OPID', json_extract_string(data, '$.meta.tx_ref') FROM recs
  UNION ALL SELECT external_id, 'TID', CAST(TRY_CAST(json_extract_string(data, '$.transfer.id') AS BIGINT) AS VARCHAR) FROM recs
), ok AS (
  SELECT id AS operation_id, 'REF' AS k, provider_reference AS v FROM intl
  UNION ALL SELECT id, 'OPID', id FROM intl
  UNION ALL SELECT id, 'TID', CAST(transfer_id AS VARCHAR) FROM intl
), pairs AS (
  SELECT DISTINCT rk.external_id, ok.operation_id FROM rk JOIN ok ON rk.k = ok.k AND rk.v = ok.v
  WHERE rk.v IS NOT NULL
)
SELECT external_id, operation_id FROM pairs
