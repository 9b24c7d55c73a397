-- Monitoring metrics, once for each segment of their campaign.
WITH feed AS (
    SELECT 'audience_size' AS metric, campaign_id, run_date AS metric_date, CAST(NULL AS INTEGER) AS status_code,
           CAST(audience_size AS DOUBLE) AS value
    FROM campaign_runs
    UNION ALL
    SELECT 'send_completion_ratio', campaign_id, run_date, NULL, total_sent / (total_sent + total_failed)
    FROM campaign_runs WHERE total_sent + total_failed <> 0
    UNION ALL
    SELECT 'run_duration_seconds', campaign_id, run_date, NULL, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6
    FROM dag_runs WHERE ended_at IS NOT NULL
    UNION ALL
    SELECT 'provider_requests', campaign_id, CAST(timezone('UTC', sent_at) AS DATE), status_code,
           count(DISTINCT batch_id)
    FROM send_batches GROUP BY ALL
)
SELECT metric, f.campaign_id, s.id AS segment_id, metric_date, status_code, value
FROM feed f LEFT JOIN segments s ON s.campaign_id = f.campaign_id
