-- Batches without recipient or message rows, and such rows whose batch is not in the batch log.
WITH batches AS (SELECT DISTINCT ON (batch_id) * FROM send_batches),
recipients AS (
    SELECT DISTINCT * FROM delivery_log
    WHERE batch_id IS NOT NULL OR outcome IS DISTINCT FROM 'skipped'
),
messages AS (SELECT DISTINCT ON (message_id) * FROM message_log)
SELECT run_id, batch_id, 'no_recipients' AS gap, CAST(batch_size AS BIGINT) AS recipients
FROM batches b
WHERE NOT EXISTS (SELECT 1 FROM recipients r WHERE r.run_id = b.run_id AND r.batch_id = b.batch_id)
UNION ALL
SELECT run_id, batch_id, 'no_messages', CAST(batch_size AS BIGINT)
FROM batches b
WHERE status_code BETWEEN 200 AND 299
  AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.run_id = b.run_id AND m.batch_id = b.batch_id)
UNION ALL
SELECT run_id, batch_id, 'recipients_without_batch', count(*)
FROM recipients r
WHERE NOT EXISTS (SELECT 1 FROM batches b WHERE r.run_id = b.run_id AND r.batch_id = b.batch_id)
GROUP BY run_id, batch_id
UNION ALL
SELECT run_id, batch_id, 'messages_without_batch', count(*)
FROM messages m
WHERE NOT EXISTS (SELECT 1 FROM batches b WHERE m.run_id = b.run_id AND m.batch_id = b.batch_id)
GROUP BY run_id, batch_id
