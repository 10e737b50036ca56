-- Each referrer's largest group of invitees sharing an IP.
WITH c AS (
  SELECT r.user_id AS referrer_id, i.value AS ip, COUNT(DISTINCT r.other_user_id) AS n
  FROM identity_links r JOIN identity_links i ON i.kind = 'IP' AND i.user_id = r.other_user_id
  WHERE r.kind = 'REFERRAL' GROUP BY 1, 2
)
SELECT referrer_id, ip AS cluster_ip, n AS largest_cluster FROM c
QUALIFY row_number() OVER (PARTITION BY referrer_id ORDER BY n DESC, ip) = 1
