-- Run history after adding outcome counts of runs not yet reported.
WITH d AS (SELECT DISTINCT * FROM delivery_log),
counts AS (
    SELECT campaign_id, run_date,
           CAST(count_if(outcome IN ('sent', 'failed', 'skipped')) AS BIGINT) AS audience_size,
           CAST(count_if(outcome = 'sent') AS BIGINT) AS total_sent, CAST(count_if(outcome = 'failed') AS BIGINT) AS total_failed,
           CAST(count_if(outcome = 'skipped') AS BIGINT) AS total_skipped, CAST(NULL AS DOUBLE) AS elapsed_seconds
    FROM d GROUP BY 1, 2
),
history AS (
    SELECT campaign_id, run_date, audience_size, total_sent, total_failed, total_skipped, elapsed_seconds FROM campaign_runs
    UNION ALL
    SELECT * FROM counts c
    WHERE NOT EXISTS (SELECT 1 FROM campaign_runs h WHERE h.campaign_id = c.campaign_id AND h.run_date = c.run_date)
)
SELECT *, campaign_id || ':' || strftime(run_date, '%Y-%m-%d') AS report_key FROM history
