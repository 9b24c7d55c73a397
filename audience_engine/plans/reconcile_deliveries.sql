-- Our sends against the provider export per campaign and renter.
WITH ours AS (
    SELECT campaign_id, renter_id, count(*) AS ours
    FROM (SELECT DISTINCT * FROM delivery_log WHERE outcome = 'sent' AND renter_id IS NOT NULL) s
    GROUP BY 1, 2
),
theirs AS (
    SELECT campaign_id, renter_id, count(*) AS theirs
    FROM (SELECT DISTINCT ON (message_id) * FROM provider_export ORDER BY message_id) p
    GROUP BY 1, 2
),
j AS (
    SELECT coalesce(o.campaign_id, t.campaign_id) AS campaign_id, coalesce(o.renter_id, t.renter_id) AS renter_id,
           coalesce(o.ours, 0) AS ours, coalesce(t.theirs, 0) AS theirs
    FROM ours o FULL OUTER JOIN theirs t ON o.campaign_id = t.campaign_id AND o.renter_id = t.renter_id
)
SELECT *, CASE WHEN ours > 1 OR theirs > 1 THEN 'duplicated' WHEN ours = 1 AND theirs = 1 THEN 'matched'
               WHEN ours = 1 THEN 'missing' ELSE 'unexpected' END AS status
FROM j
