-- p95 duration (linear interpolation) and SLA misses per campaign over finished tries.
WITH d AS (
    SELECT campaign_id, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS secs
    FROM dag_runs WHERE ended_at IS NOT NULL
)
SELECT campaign_id, count(*) AS n_runs, quantile_cont(secs, 0.95) AS p95_seconds,
       CAST(count_if(secs > 10800) AS BIGINT) AS over_sla, quantile_cont(secs, 0.95) > 7200 AS warn
FROM d GROUP BY campaign_id
