-- Sent, failed and skipped recipients per campaign run, repeated rows once.
WITH d AS (SELECT DISTINCT * FROM delivery_log)
SELECT campaign_id, run_date,
       CAST(count_if(outcome = 'sent') + count_if(outcome = 'failed') + count_if(outcome = 'skipped') AS BIGINT) AS audience_size,
       CAST(count_if(outcome = 'sent') AS BIGINT) AS total_sent, CAST(count_if(outcome = 'failed') AS BIGINT) AS total_failed,
       CAST(count_if(outcome = 'skipped') AS BIGINT) AS total_skipped
FROM d GROUP BY 1, 2
