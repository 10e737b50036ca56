-- Alerts of the case tool by rule: decided, reported, and hours to the first decision.
WITH delivered AS (
  SELECT id, sent_at, unnest(from_json(json_extract(feedback, '$.case.reviews'), '["json"]')) AS r
  FROM case_feedback WHERE json_valid(feedback)
), reviews AS (
  SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY r->>'token' ORDER BY sent_at DESC, id DESC) = 1
), alerts AS (
  SELECT r, unnest(from_json(json_extract(r, '$.alerts'), '["json"]')) AS a FROM reviews
), decisions AS (
  SELECT r->>'token' AS token, unnest(from_json(json_extract(r, '$.decisions'), '["json"]')) AS d FROM reviews WHERE r->>'status' = 'completed'
), done AS (
  SELECT token, MIN(CAST(d->>'decision_made_at' AS TIMESTAMPTZ)) AS first_at, BOOL_OR(d->>'choice_name' = 'file_report') AS reported FROM decisions GROUP BY token
), per_alert AS (
  SELECT a->>'rule' AS rule, a->>'id' AS id, MIN(CAST(a->>'triggered_at' AS TIMESTAMPTZ)) AS triggered_at,
    BOOL_OR(r->>'status' = 'completed') AS decided, COALESCE(BOOL_OR(reported), false) AS reported, MIN(first_at) AS first_at
  FROM alerts LEFT JOIN done ON token = r->>'token' GROUP BY ALL
)
SELECT rule, COUNT(*) AS n_alerts, COUNT(*) FILTER (WHERE decided) AS n_decided, COUNT(*) FILTER (WHERE reported) AS n_reported,
  COUNT(*) FILTER (WHERE reported) / NULLIF(COUNT(*) FILTER (WHERE decided), 0) AS reported_share,
  median((epoch_us(first_at) - epoch_us(triggered_at)) / 3600000000.0) FILTER (WHERE decided) AS median_hours
FROM per_alert GROUP BY rule
