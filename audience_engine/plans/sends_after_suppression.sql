-- Sends later than a renter's first suppression, per campaign and renter.
WITH sends AS (
    SELECT DISTINCT * FROM delivery_log WHERE outcome = 'sent' AND renter_id IS NOT NULL
)
SELECT s.campaign_id, s.renter_id, x.suppressed_at, count(*) AS sends,
       min(s.sent_at) AS first_sent_at, max(s.sent_at) AS last_sent_at
FROM sends s
JOIN (SELECT renter_id, min(suppressed_at) AS suppressed_at FROM suppression_list GROUP BY renter_id) x
  ON x.renter_id = s.renter_id AND s.sent_at > x.suppressed_at
GROUP BY s.campaign_id, s.renter_id, x.suppressed_at
