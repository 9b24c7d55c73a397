-- Delivered share of provider-reported messages per campaign and UTC report date.
WITH p AS (SELECT DISTINCT ON (message_id) *, lower(trim(status)) AS s FROM provider_export ORDER BY message_id),
d AS (
    SELECT campaign_id, CAST(timezone('UTC', reported_at) AS DATE) AS report_date, count(*) AS messages,
           CAST(count_if(s = 'delivered') AS BIGINT) AS delivered, CAST(count_if(s = 'undelivered') AS BIGINT) AS undelivered,
           CAST(count_if(s = 'expired') AS BIGINT) AS expired
    FROM p GROUP BY 1, 2
)
SELECT campaign_id, report_date, messages, delivered, undelivered, expired,
       messages - delivered - undelivered - expired AS other, delivered / messages AS delivered_rate
FROM d
