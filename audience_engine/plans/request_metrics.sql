-- Provider requests per campaign and final status, one line per batch id.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM send_batches ORDER BY batch_id)
SELECT campaign_id, status_code, count(*) AS requests, CAST(sum(batch_size) AS BIGINT) AS recipients,
       CAST(sum(attempts) AS BIGINT) AS calls
FROM b GROUP BY campaign_id, status_code
