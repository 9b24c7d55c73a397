-- Score rows and renters per UTC date and model version.
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS score_date, model_version, count(*) AS n_rows,
       count(DISTINCT renter_id) AS n_renters, min(scored_at) AS first_scored_at,
       max(scored_at) AS last_scored_at
FROM renter_send_scores
GROUP BY 1, 2
