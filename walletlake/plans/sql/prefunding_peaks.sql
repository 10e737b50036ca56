-- Days with the greatest net payout per provider and currency, ties included.
WITH live AS (
  SELECT * FROM (SELECT * FROM operations QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) WHERE is_deleted IS NOT TRUE
), d AS (
  SELECT provider, currency, CAST(created_at AS DATE) AS day, CAST(SUM(CASE product WHEN 'WITHDRAWAL' THEN amount ELSE -amount END) AS DECIMAL(18,4)) AS net_payout,
    COUNT(*) AS n_operations
  FROM live WHERE product IN ('DEPOSIT', 'WITHDRAWAL') AND status = 'SETTLED' AND provider IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM d WHERE net_payout > 0 QUALIFY rank() OVER (PARTITION BY provider, currency ORDER BY net_payout DESC) = 1
