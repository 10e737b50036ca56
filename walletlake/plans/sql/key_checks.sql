-- NULL and duplicated key values per table key column.
WITH k AS (
  SELECT 'users' AS t, 'id' AS c, CAST(id AS VARCHAR) AS v FROM users
  UNION ALL SELECT 'transfers', 'id', CAST(id AS VARCHAR) FROM transfers
  UNION ALL SELECT 'journals', 'id', CAST(id AS VARCHAR) FROM journals
  UNION ALL SELECT 'ledger_entries', 'id', CAST(id AS VARCHAR) FROM ledger_entries
  UNION ALL SELECT 'operations', 'id', id FROM operations
  UNION ALL SELECT 'card_transactions', 'id', id FROM card_transactions
  UNION ALL SELECT 'identity_links', 'id', CAST(id AS VARCHAR) FROM identity_links
  UNION ALL SELECT 'external_records', 'external_id', external_id FROM external_records
  UNION ALL SELECT 'exchange_rates', 'id', CAST(id AS VARCHAR) FROM exchange_rates
), g AS (SELECT t, c, v, COUNT(*) AS n FROM k GROUP BY ALL)
SELECT t AS table_name, c AS column_name, SUM(n) AS n_rows, COALESCE(SUM(n) FILTER (WHERE v IS NULL), 0) AS n_null,
  COUNT(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS n_duplicated,
  COALESCE(SUM(n) FILTER (WHERE v IS NULL), 0) = 0 AND COUNT(*) FILTER (WHERE v IS NOT NULL AND n > 1) = 0 AS passed
FROM g GROUP BY t, c
