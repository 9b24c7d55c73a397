-- Audience size against the trailing 14-day mean and sample deviation.
WITH b AS (
    SELECT h.campaign_id, h.run_date, h.audience_size,
           (SELECT avg(p.audience_size) FROM campaign_runs p
             WHERE p.campaign_id = h.campaign_id
               AND p.run_date BETWEEN h.run_date - INTERVAL 14 DAY AND h.run_date - INTERVAL 1 DAY) AS baseline_mean,
           (SELECT stddev_samp(p.audience_size) FROM campaign_runs p
             WHERE p.campaign_id = h.campaign_id
               AND p.run_date BETWEEN h.run_date - INTERVAL 14 DAY AND h.run_date - INTERVAL 1 DAY) AS baseline_sd
    FROM campaign_runs h
),
z AS (
    SELECT *, CASE WHEN baseline_sd IS NOT NULL AND baseline_sd <> 0
                   THEN (audience_size - baseline_mean) / baseline_sd END AS z
    FROM b
)
SELECT campaign_id, run_date, audience_size, baseline_mean, baseline_sd, z,
       CASE WHEN abs(z) > 3 THEN 'page' WHEN abs(z) > 2 THEN 'warn' ELSE 'ok' END AS level
FROM z
