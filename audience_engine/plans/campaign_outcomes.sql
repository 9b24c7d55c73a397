-- Renters reached per campaign run, and those who unsubscribed within 7 days of their first send.
WITH sends AS (
    SELECT campaign_id, run_date, renter_id, min(sent_at) AS first_sent
    FROM delivery_log WHERE outcome = 'sent' AND renter_id IS NOT NULL
    GROUP BY 1, 2, 3
),
flagged AS (
    SELECT s.*, EXISTS (
        SELECT 1 FROM suppression_list u
        WHERE u.renter_id = s.renter_id AND lower(trim(u.suppression_reason)) = 'unsubscribed'
          AND u.suppressed_at > s.first_sent AND u.suppressed_at <= s.first_sent + INTERVAL 7 DAY
    ) AS unsub
    FROM sends s
)
SELECT campaign_id, run_date, count(*) AS reached, CAST(count_if(unsub) AS BIGINT) AS unsubscribed,
       count_if(unsub) / count(*) AS unsubscribe_rate
FROM flagged GROUP BY 1, 2
