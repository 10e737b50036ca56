-- User identifiers equal to a denylist entry that is not removed.
SELECT DISTINCT i.user_id, i.kind, i.value
FROM identity_links i JOIN identity_links d ON d.kind = 'DENYLIST' AND d.removed_at IS NULL AND d.value = i.value
WHERE i.kind IN ('DEVICE', 'INSTRUMENT', 'PHONE', 'EMAIL', 'KYC_DOCUMENT') AND i.user_id IS NOT NULL
