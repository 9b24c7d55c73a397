-- Runs of five or more consecutive non-2xx batches within a run.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM send_batches ORDER BY batch_id),
m AS (
    SELECT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok,
           sum(CASE WHEN coalesce(status_code BETWEEN 200 AND 299, false) THEN 1 ELSE 0 END)
               OVER (PARTITION BY run_id ORDER BY sent_at, batch_id ROWS UNBOUNDED PRECEDING) AS grp
    FROM b
)
SELECT run_id, first(campaign_id ORDER BY sent_at, batch_id) AS campaign_id, min(sent_at) AS streak_start,
       max(sent_at) AS streak_end, count(*) AS n_batches, first(batch_id ORDER BY sent_at, batch_id) AS first_batch_id
FROM m WHERE NOT ok
GROUP BY run_id, grp
HAVING count(*) >= 5
