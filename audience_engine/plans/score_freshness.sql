-- Whether scores for 2025-06-30 have landed (at least one row that UTC day).
SELECT DATE '2025-06-30' AS run_date, max(scored_at) AS latest_scored_at, count(*) AS n_rows,
       count(*) >= 1 AS is_fresh
FROM renter_send_scores
WHERE scored_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND scored_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
