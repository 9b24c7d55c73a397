-- Rate-limit retries per campaign and UTC send date.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM send_batches ORDER BY batch_id)
SELECT campaign_id, CAST(timezone('UTC', sent_at) AS DATE) AS send_date, count(*) AS batches,
       CAST(count_if(attempts > 1) AS BIGINT) AS retried, CAST(count_if(status_code = 429) AS BIGINT) AS exhausted,
       CAST(coalesce(sum(attempts - 1), 0) AS BIGINT) AS extra_calls
FROM b GROUP BY 1, 2
