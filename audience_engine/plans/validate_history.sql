-- The size gate for every run-history row: 14-day mean of earlier days, verdict.
WITH b AS (
    SELECT h.campaign_id, h.run_date, h.audience_size,
           (SELECT avg(p.audience_size) FROM campaign_runs p
             WHERE p.campaign_id = h.campaign_id
               AND p.run_date BETWEEN h.run_date - INTERVAL 14 DAY AND h.run_date - INTERVAL 1 DAY) AS baseline
    FROM campaign_runs h
)
SELECT campaign_id, run_date, audience_size, baseline,
       CASE WHEN audience_size = 0 THEN 'empty'
            WHEN baseline IS NOT NULL AND baseline <> 0 AND audience_size > 2.0 * baseline THEN 'anomaly'
            ELSE 'ok' END AS verdict
FROM b
