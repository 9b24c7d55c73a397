-- Pairs of tries of one campaign active at the same time, earlier start first.
SELECT a.campaign_id, a.run_id, a.try_number, b.run_id AS other_run_id, b.try_number AS other_try_number,
       b.started_at AS overlap_start
FROM dag_runs a
JOIN dag_runs b ON a.campaign_id = b.campaign_id
 AND (a.started_at < b.started_at OR (a.started_at = b.started_at
      AND (a.run_id < b.run_id OR (a.run_id = b.run_id AND a.try_number < b.try_number))))
 AND (a.ended_at IS NULL OR b.started_at < a.ended_at)
 AND (b.ended_at IS NULL OR a.started_at < b.ended_at)
