-- Recipients sent and failed per campaign and UTC send date.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM send_batches ORDER BY batch_id),
d AS (
    SELECT campaign_id, CAST(timezone('UTC', sent_at) AS DATE) AS send_date,
           CAST(sum(CASE WHEN coalesce(status_code BETWEEN 200 AND 299, false) THEN batch_size ELSE 0 END) AS BIGINT) AS sent,
           CAST(sum(CASE WHEN coalesce(status_code BETWEEN 200 AND 299, false) THEN 0 ELSE batch_size END) AS BIGINT) AS failed
    FROM b GROUP BY 1, 2
)
SELECT *, CAST(sent AS DOUBLE) / NULLIF(sent + failed, 0) AS ratio FROM d
