-- Each message id of our log or the provider's export, and what became of it.
WITH ids AS (
    SELECT message_id FROM message_log UNION SELECT message_id FROM provider_export
),
ours AS (SELECT DISTINCT ON (message_id) * FROM message_log),
theirs AS (SELECT DISTINCT ON (message_id) * FROM provider_export)
SELECT i.message_id,
       CASE WHEN o.message_id IS NULL THEN t.campaign_id ELSE o.campaign_id END AS campaign_id,
       CASE WHEN o.message_id IS NULL THEN t.renter_id ELSE o.renter_id END AS renter_id,
       o.run_id, o.batch_id, o.accepted_at, t.reported_at,
       CASE WHEN t.message_id IS NULL THEN 'unreported'
            WHEN o.message_id IS NULL THEN 'unlogged'
            WHEN o.campaign_id IS DISTINCT FROM t.campaign_id OR o.renter_id IS DISTINCT FROM t.renter_id
                THEN 'mismatch'
            WHEN lower(trim(t.status)) = 'delivered' THEN 'delivered'
            ELSE 'undelivered' END AS result
FROM ids i LEFT JOIN ours o USING (message_id) LEFT JOIN theirs t USING (message_id)
WHERE i.message_id IS NOT NULL
