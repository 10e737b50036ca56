-- First time of each onboarding step per user, the furthest stage and step gaps.
WITH f AS (
  SELECT user_id,
    MIN(client_event_time) FILTER (WHERE event_type = 'signup_started') AS started_at,
    MIN(client_event_time) FILTER (WHERE event_type = 'signup_completed') AS completed_at,
    MIN(client_event_time) FILTER (WHERE event_type = 'kyc_document_submitted') AS document_at,
    MIN(client_event_time) FILTER (WHERE event_type = 'selfie_submitted') AS selfie_at
  FROM app_events WHERE user_id IS NOT NULL
    AND event_type IN ('signup_started', 'signup_completed', 'kyc_document_submitted', 'selfie_submitted')
  GROUP BY user_id
)
SELECT *, CASE WHEN selfie_at IS NOT NULL THEN 'SELFIE' WHEN document_at IS NOT NULL THEN 'DOCUMENT'
               WHEN completed_at IS NOT NULL THEN 'COMPLETED' WHEN started_at IS NOT NULL THEN 'STARTED' END AS stage,
  (epoch_us(completed_at) - epoch_us(started_at)) / 60000000.0 AS minutes_to_complete,
  (epoch_us(document_at) - epoch_us(completed_at)) / 60000000.0 AS minutes_to_document
FROM f
