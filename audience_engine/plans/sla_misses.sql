-- Tries that ended after 08:00 UTC of their run date, or never ended.
WITH r AS (SELECT *, to_timestamp(epoch(CAST(run_date AS TIMESTAMP)) + 8 * 3600) AS due FROM dag_runs)
SELECT run_id, try_number, campaign_id, run_date, state,
       CAST(floor((epoch_us(ended_at) - epoch_us(due)) / 60e6) AS BIGINT) AS minutes_late
FROM r WHERE ended_at IS NULL OR ended_at > due
