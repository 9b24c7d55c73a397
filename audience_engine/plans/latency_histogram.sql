-- Batches per campaign and latency bucket.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM send_batches ORDER BY batch_id),
bounds(lower_ms, upper_ms) AS (
    VALUES (0.0, 100.0), (100.0, 250.0), (250.0, 500.0), (500.0, 1000.0), (1000.0, 2500.0),
           (2500.0, 5000.0), (5000.0, NULL)
)
SELECT b.campaign_id, CAST(k.lower_ms AS DOUBLE) AS lower_ms, CAST(k.upper_ms AS DOUBLE) AS upper_ms, count(*) AS n
FROM b JOIN bounds k ON b.elapsed_ms >= k.lower_ms AND (k.upper_ms IS NULL OR b.elapsed_ms < k.upper_ms)
GROUP BY 1, 2, 3
