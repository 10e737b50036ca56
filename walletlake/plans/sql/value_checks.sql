-- Values outside accepted lists or ranges; NULL passes.
WITH r AS (
  SELECT 'users.tier' AS rule_name, COUNT(*) FILTER (WHERE tier IS NOT NULL AND tier NOT IN ('TIER_0', 'TIER_1', 'TIER_2', 'TIER_3', 'UNVERIFIED')) AS n_failed, COUNT(tier) AS n_non_null FROM users
  UNION ALL SELECT 'transfers.status', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('SETTLED', 'FAILED', 'PENDING')), COUNT(status) FROM transfers
  UNION ALL SELECT 'operations.status', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'SETTLED', 'FAILED', 'REVERSED')), COUNT(status) FROM operations
  UNION ALL SELECT 'external_records.status', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('accepted', 'declined', 'won', 'lost', 'initiated')), COUNT(status) FROM external_records WHERE type = 'CHARGEBACK'
  UNION ALL SELECT 'transfers.origin_amount', COUNT(*) FILTER (WHERE origin_amount < 0), COUNT(origin_amount) FROM transfers
)
SELECT rule_name, n_failed, n_non_null, n_failed = 0 AND n_non_null > 0 AS passed FROM r
