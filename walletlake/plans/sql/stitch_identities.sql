-- Each user's highest analytics id plus ids merged with it in either direction (one hop).
WITH a AS (SELECT user_id, MAX(amplitude_id) AS anchor_id FROM app_events WHERE user_id IS NOT NULL GROUP BY 1),
m AS (
  SELECT TRY_CAST(value AS BIGINT) AS x, TRY_CAST(detail AS BIGINT) AS y FROM identity_links WHERE kind = 'ANALYTICS_MERGE'
  UNION SELECT TRY_CAST(detail AS BIGINT), TRY_CAST(value AS BIGINT) FROM identity_links WHERE kind = 'ANALYTICS_MERGE'
)
SELECT a.user_id, a.anchor_id,
  list_sort(list_distinct(list_concat([a.anchor_id], COALESCE(list(m.y) FILTER (WHERE m.y IS NOT NULL), [])))) AS analytics_ids
FROM a LEFT JOIN m ON m.x = a.anchor_id AND m.y IS NOT NULL
GROUP BY a.user_id, a.anchor_id
