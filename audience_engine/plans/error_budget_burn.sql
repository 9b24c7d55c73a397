-- Share of the 30-day error budget (1% of attempts) burned by the last 7 days.
WITH w AS (
    SELECT h.campaign_id, h.run_date,
           (SELECT CAST(sum(p.total_failed) AS BIGINT) FROM campaign_runs p
             WHERE p.campaign_id = h.campaign_id
               AND p.run_date BETWEEN h.run_date - INTERVAL 6 DAY AND h.run_date) AS failed_7d,
           (SELECT CAST(sum(p.total_sent + p.total_failed) AS BIGINT) FROM campaign_runs p
             WHERE p.campaign_id = h.campaign_id
               AND p.run_date BETWEEN h.run_date - INTERVAL 29 DAY AND h.run_date) AS attempts_30d
    FROM campaign_runs h
),
b AS (
    SELECT *, CASE WHEN attempts_30d <> 0 THEN failed_7d / (0.01 * attempts_30d) END AS burn FROM w
)
SELECT campaign_id, run_date, failed_7d, attempts_30d, burn,
       CASE WHEN burn IS NOT NULL THEN burn > 0.25 END AS freeze
FROM b
