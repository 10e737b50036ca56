-- Settled totals at each month's close and now.
WITH v AS (SELECT DISTINCT id, updated_at, created_at, product, currency, CASE WHEN status = 'SETTLED' AND is_deleted IS NOT TRUE THEN amount ELSE 0 END AS share FROM operations
), l AS (
  SELECT *, date_trunc('month', created_at) AS month FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), c AS (
  SELECT v.id, v.share FROM v JOIN l USING (id) WHERE v.updated_at < l.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY v.updated_at DESC) = 1
)
SELECT CAST(month AS DATE) AS month, product, currency, SUM(COALESCE(c.share, 0)) AS total_at_close, SUM(l.share) AS total_now,
  SUM(l.share - COALESCE(c.share, 0)) AS difference, COUNT(*) FILTER (WHERE l.share <> COALESCE(c.share, 0)) AS n_changed
FROM l LEFT JOIN c USING (id) WHERE month >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND month < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY 1, 2, 3
