-- Matched, external-only and internal-only rows with the latest chargeback status.
WITH live AS (
  SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lo AS (SELECT * FROM live WHERE is_deleted IS NOT TRUE), first_tick AS (
  SELECT currency, arg_min(rate, timestamp) AS rate FROM exchange_rates GROUP BY currency
), recs AS (
  SELECT * FROM external_records WHERE type <> 'CHARGEBACK'
  QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY created_at) = 1
), intl AS (SELECT * FROM lo WHERE product IN ('DEPOSIT', 'WITHDRAWAL') AND provider_reference IS NOT NULL), rk AS (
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
),
cb AS (
  SELECT json_extract_string(data, '$.flw_ref') AS ref, status FROM external_records WHERE type = 'CHARGEBACK'
    AND json_extract_string(data, '$.flw_ref') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(data, '$.flw_ref') ORDER BY created_at DESC, external_id DESC) = 1
), rows AS (
  SELECT external_id, operation_id, 'MATCHED' AS state FROM pairs
  UNION ALL SELECT external_id, NULL, 'EXTERNAL_ONLY' FROM recs WHERE external_id NOT IN (SELECT external_id FROM pairs)
  UNION ALL SELECT NULL, id, 'INTERNAL_ONLY' FROM intl WHERE id NOT IN (SELECT operation_id FROM pairs)
)
SELECT x.external_id, x.operation_id, x.state, r.amount AS external_amount, i.amount AS internal_amount,
  cb.status AS latest_chargeback_status
FROM rows x LEFT JOIN recs r ON r.external_id = x.external_id LEFT JOIN intl i ON i.id = x.operation_id
LEFT JOIN cb ON cb.ref = i.provider_reference
