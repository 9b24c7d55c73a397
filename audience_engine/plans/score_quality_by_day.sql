-- Unusable or suspicious score rows per UTC date.
WITH s AS (
    SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS score_date FROM renter_send_scores
),
per_day AS (
    SELECT score_date,
           count(*) AS n_rows,
           CAST(count_if(predicted_conversion_probability IS NULL) AS BIGINT) AS n_null_score,
           CAST(count_if(isnan(predicted_conversion_probability)) AS BIGINT) AS n_nan_score,
           CAST(count_if(NOT isnan(predicted_conversion_probability)
                         AND (predicted_conversion_probability < 0 OR predicted_conversion_probability > 1))
                AS BIGINT) AS n_out_of_range,
           CAST(count_if(model_version IS NULL) AS BIGINT) AS n_null_version
    FROM s GROUP BY score_date
),
distinct_rows AS (
    SELECT score_date, count(*) AS n_distinct
    FROM (SELECT DISTINCT score_date, renter_id, predicted_conversion_probability, model_version, scored_at FROM s) d
    GROUP BY score_date
),
instants AS (
    SELECT score_date, count(*) AS n_same_instant
    FROM (
        SELECT score_date, renter_id, scored_at
        FROM (SELECT DISTINCT score_date, renter_id, predicted_conversion_probability, model_version, scored_at FROM s) d
        GROUP BY score_date, renter_id, scored_at
        HAVING count(*) >= 2
    ) x
    GROUP BY score_date
)
SELECT p.score_date, p.n_rows, p.n_null_score, p.n_nan_score, p.n_out_of_range, p.n_null_version,
       p.n_rows - d.n_distinct AS n_exact_repeats, coalesce(i.n_same_instant, 0) AS n_same_instant
FROM per_day p
JOIN distinct_rows d USING (score_date)
LEFT JOIN instants i USING (score_date)
