-- One health line per campaign run: size verdict, anomaly level, completion, duplicates, alert windows.
WITH hist AS (
    SELECT h.campaign_id, h.run_date, h.audience_size,
           (SELECT avg(p.audience_size) FROM campaign_runs p WHERE p.campaign_id = h.campaign_id
              AND p.run_date BETWEEN h.run_date - INTERVAL 14 DAY AND h.run_date - INTERVAL 1 DAY) AS baseline,
           (SELECT stddev_samp(p.audience_size) FROM campaign_runs p WHERE p.campaign_id = h.campaign_id
              AND p.run_date BETWEEN h.run_date - INTERVAL 14 DAY AND h.run_date - INTERVAL 1 DAY) AS sd,
           (SELECT sum(p.total_sent) FROM campaign_runs p WHERE p.campaign_id = h.campaign_id
              AND p.run_date BETWEEN h.run_date - INTERVAL 29 DAY AND h.run_date) AS sent_30d,
           (SELECT sum(p.total_failed) FROM campaign_runs p WHERE p.campaign_id = h.campaign_id
              AND p.run_date BETWEEN h.run_date - INTERVAL 29 DAY AND h.run_date) AS failed_30d
    FROM campaign_runs h
),
dups AS (
    SELECT campaign_id, run_date, count(*) AS n FROM (
        SELECT campaign_id, run_date, renter_id
        FROM (SELECT DISTINCT * FROM delivery_log WHERE outcome = 'sent' AND renter_id IS NOT NULL) s
        GROUP BY 1, 2, 3 HAVING count(*) > 1) x
    GROUP BY 1, 2
),
windows AS (
    SELECT campaign_id, to_timestamp(floor(epoch(sent_at) / 600) * 600) AS window_start,
           count_if(status_code BETWEEN 500 AND 599) / count(*) > 0.05 AS alert
    FROM (SELECT DISTINCT ON (batch_id) * FROM send_batches ORDER BY batch_id) b
    GROUP BY 1, 2
),
alerts AS (
    SELECT campaign_id, CAST(timezone('UTC', window_start) AS DATE) AS run_date, count(*) AS n
    FROM windows WHERE alert GROUP BY 1, 2
)
SELECT h.campaign_id, h.run_date, h.audience_size,
       CASE WHEN h.audience_size = 0 THEN 'empty'
            WHEN h.baseline IS NOT NULL AND h.baseline <> 0 AND h.audience_size > 2.0 * h.baseline THEN 'anomaly'
            ELSE 'ok' END AS verdict,
       CASE WHEN h.sd IS NOT NULL AND h.sd <> 0 AND abs((h.audience_size - h.baseline) / h.sd) > 3 THEN 'page'
            WHEN h.sd IS NOT NULL AND h.sd <> 0 AND abs((h.audience_size - h.baseline) / h.sd) > 2 THEN 'warn'
            ELSE 'ok' END AS level,
       CASE WHEN h.sent_30d + h.failed_30d <> 0 THEN CAST(h.sent_30d AS DOUBLE) / (h.sent_30d + h.failed_30d) END
           AS completion_ratio,
       coalesce(d.n, 0) AS duplicate_keys, coalesce(a.n, 0) AS alert_windows
FROM hist h
LEFT JOIN dups d ON d.campaign_id = h.campaign_id AND d.run_date = h.run_date
LEFT JOIN alerts a ON a.campaign_id = h.campaign_id AND a.run_date = h.run_date
