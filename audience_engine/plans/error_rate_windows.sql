-- 5xx share per campaign in ten-minute windows aligned to midnight UTC.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM send_batches ORDER BY batch_id),
w AS (
    SELECT campaign_id, status_code, to_timestamp(floor(epoch(sent_at) / 600) * 600) AS window_start FROM b
)
SELECT campaign_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS requests,
       CAST(count_if(status_code BETWEEN 500 AND 599) AS BIGINT) AS errors,
       count_if(status_code BETWEEN 500 AND 599) / count(*) AS error_rate,
       count_if(status_code BETWEEN 500 AND 599) / count(*) > 0.05 AS alert
FROM w GROUP BY campaign_id, window_start
