-- Document rejection reasons of the last six months ranked by distinct documents.
WITH r AS (
  SELECT substr(detail, instr(detail, '|') + 1) AS reason, value FROM identity_links
  WHERE kind = 'KYC_DOCUMENT' AND status = 'REJECTED' AND instr(detail, '|') > 0
    AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), c AS (SELECT reason, COUNT(DISTINCT value) AS n_documents FROM r WHERE reason <> '' GROUP BY reason)
SELECT reason, n_documents, CAST(dense_rank() OVER (ORDER BY n_documents DESC) AS INTEGER) AS rank FROM c
