-- The recipient log per batch, checked against the batch log.
WITH r AS (SELECT DISTINCT * FROM delivery_log WHERE batch_id IS NOT NULL),
g AS (
    SELECT batch_id, min(campaign_id) AS campaign_id, min(run_id) AS run_id, min(sent_at) AS sent_at,
           count(*) AS recipients, CAST(count_if(outcome = 'sent') AS BIGINT) AS sent,
           CAST(count_if(outcome = 'failed') AS BIGINT) AS failed,
           CASE WHEN min(status_code) = max(status_code) AND count(status_code) = count(*)
                THEN min(status_code) END AS status_code
    FROM r GROUP BY batch_id
),
sb AS (SELECT DISTINCT ON (batch_id) batch_id, batch_size FROM send_batches ORDER BY batch_id)
SELECT g.batch_id, g.campaign_id, g.run_id, g.sent_at, g.recipients, g.sent, g.failed,
       CAST(g.status_code AS INTEGER) AS status_code, sb.batch_id IS NOT NULL AS in_batch_log,
       CASE WHEN sb.batch_id IS NOT NULL THEN sb.batch_size = g.recipients END AS size_matches
FROM g LEFT JOIN sb ON sb.batch_id = g.batch_id
