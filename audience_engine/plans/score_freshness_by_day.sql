-- Score rows, renters and latest time per UTC date.
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS score_date, count(*) AS n_rows,
       count(DISTINCT renter_id) AS n_renters, max(scored_at) AS latest_scored_at
FROM renter_send_scores
GROUP BY 1
