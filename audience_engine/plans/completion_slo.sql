-- Trailing 30-day completion ratio per campaign-run against 99%.
WITH w AS (
    SELECT h.campaign_id, h.run_date,
           (SELECT CAST(sum(p.total_sent) AS BIGINT) FROM campaign_runs p
             WHERE p.campaign_id = h.campaign_id
               AND p.run_date BETWEEN h.run_date - INTERVAL 29 DAY AND h.run_date) AS sent_30d,
           (SELECT CAST(sum(p.total_failed) AS BIGINT) FROM campaign_runs p
             WHERE p.campaign_id = h.campaign_id
               AND p.run_date BETWEEN h.run_date - INTERVAL 29 DAY AND h.run_date) AS failed_30d
    FROM campaign_runs h
),
r AS (
    SELECT *, CASE WHEN sent_30d + failed_30d <> 0
                   THEN CAST(sent_30d AS DOUBLE) / (sent_30d + failed_30d) END AS ratio
    FROM w
)
SELECT campaign_id, run_date, sent_30d, failed_30d, ratio,
       CASE WHEN ratio IS NOT NULL THEN ratio >= 0.99 END AS meets
FROM r
