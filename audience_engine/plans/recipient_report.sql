-- One row per campaign, run date and renter: sent before failed before skipped, then the earliest.
SELECT campaign_id, run_date, renter_id, outcome, run_id, batch_id, sent_at
FROM delivery_log
WHERE renter_id IS NOT NULL AND outcome IN ('sent', 'failed', 'skipped')
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, run_date, renter_id
    ORDER BY CASE outcome WHEN 'sent' THEN 1 WHEN 'failed' THEN 2 ELSE 3 END,
             sent_at, batch_id NULLS LAST, run_id
) = 1
