-- Renters with a failed delivery and no successful one in the campaign.
WITH r AS (SELECT * FROM delivery_log WHERE renter_id IS NOT NULL)
SELECT campaign_id, renter_id,
       count(DISTINCT CASE WHEN outcome = 'failed' THEN struct_pack(d := run_date, b := batch_id) END) AS failures,
       max(CASE WHEN outcome = 'failed' THEN sent_at END) AS last_failed_at
FROM r GROUP BY 1, 2
HAVING count_if(outcome = 'sent') = 0 AND count_if(outcome = 'failed') > 0
