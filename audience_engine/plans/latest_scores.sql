-- Latest score per renter on 2025-06-30.
WITH latest AS (
    SELECT renter_id, predicted_conversion_probability, model_version, scored_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY renter_id
            ORDER BY scored_at DESC,
                     CASE WHEN isnan(predicted_conversion_probability) THEN NULL
                          ELSE predicted_conversion_probability END DESC NULLS LAST,
                     model_version DESC NULLS LAST,
                     isnan(predicted_conversion_probability) DESC NULLS LAST) AS rn
        FROM renter_send_scores
        WHERE renter_id IS NOT NULL
          AND scored_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
          AND scored_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ) ranked
    WHERE rn = 1
)
SELECT * FROM latest
