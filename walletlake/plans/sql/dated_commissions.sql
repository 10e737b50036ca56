-- Commission on data bundles at the rate valid on the day of purchase.
WITH live AS (
  SELECT * FROM (SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) WHERE is_deleted IS NOT TRUE
), rates(network, pct, lo, hi) AS (VALUES
  ('net_a', 3.0, DATE '2024-01-01', DATE '2024-03-31'), ('net_a', 3.5, DATE '2024-04-01', DATE '2024-12-31'),
  ('net_b', 4.0, DATE '2024-01-01', DATE '2024-12-31'), ('net_c', 2.5, DATE '2024-02-01', DATE '2024-12-31')
), d AS (
  SELECT *, CASE WHEN json_valid(details) THEN json_extract_string(details, '$.network') END AS network FROM live
  WHERE product = 'DATA' AND status = 'SETTLED' AND reverse_transfer_id IS NULL
)
SELECT d.id AS operation_id, d.network, currency, amount, CAST(pct AS DOUBLE) AS rate_pct,
  CAST(ROUND(CAST(amount AS DECIMAL(30,4)) * CAST(pct AS DECIMAL(4,1)) / 100, 4) AS DECIMAL(18,4)) AS commission
FROM d LEFT JOIN rates r ON r.network = d.network AND CAST(created_at AS DATE) BETWEEN lo AND hi
