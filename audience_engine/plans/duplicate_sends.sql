-- Renters sent one campaign more than once on a run date.
WITH s AS (SELECT DISTINCT * FROM delivery_log WHERE outcome = 'sent' AND renter_id IS NOT NULL)
SELECT campaign_id, run_date, renter_id, count(*) AS n_sends, count(DISTINCT batch_id) AS n_batches
FROM s GROUP BY 1, 2, 3 HAVING count(*) > 1
