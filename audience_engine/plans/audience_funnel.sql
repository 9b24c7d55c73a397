-- Row counts after each audience step on 2025-06-30.
WITH counts AS (
    SELECT renter_id, count(*) AS search_count
    FROM renter_activity
    WHERE event_type = 'search' AND renter_id IS NOT NULL
      AND event_timestamp >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2025-06-30 00:00:00+00'
    GROUP BY renter_id
    HAVING count(*) >= 3
),
eligible AS (
    SELECT renter_id, email, phone, last_login
    FROM renter_profiles
    WHERE subscription_status = 'churned'
      AND last_login < TIMESTAMPTZ '2025-05-31 00:00:00+00'
      AND phone IS NOT NULL AND phone <> ''
      AND sms_consent
      AND (dnd_until IS NULL OR dnd_until <= TIMESTAMPTZ '2025-06-30 00:00:00+00')
),
audience AS (
    SELECT e.renter_id, e.email, e.phone, e.last_login, c.search_count,
           CAST(date_diff('day', CAST(timezone('UTC', e.last_login) AS DATE), DATE '2025-06-30') AS BIGINT)
               AS days_since_login
    FROM eligible e
    JOIN counts c ON c.renter_id = e.renter_id
    WHERE NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = e.renter_id)
),
latest AS (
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
),
scored AS (
    SELECT a.*, l.predicted_conversion_probability, l.model_version
    FROM audience a
    JOIN latest l ON l.renter_id = a.renter_id
    WHERE l.predicted_conversion_probability IS NOT NULL
      AND NOT isnan(l.predicted_conversion_probability)
      AND l.predicted_conversion_probability >= 0.30
),
usable AS (
    SELECT a.renter_id FROM audience a JOIN latest l ON l.renter_id = a.renter_id
    WHERE l.predicted_conversion_probability IS NOT NULL AND NOT isnan(l.predicted_conversion_probability)
)
SELECT CAST(1 AS INTEGER) AS step_no, 'searchers' AS step, count(*) AS rows FROM counts
UNION ALL SELECT 2, 'eligible_profiles', count(*) FROM eligible
UNION ALL SELECT 3, 'joined', count(*) FROM eligible e JOIN counts c ON c.renter_id = e.renter_id
UNION ALL SELECT 4, 'unsuppressed', count(*) FROM audience
UNION ALL SELECT 5, 'scored', count(*) FROM usable
UNION ALL SELECT 6, 'selected', count(*) FROM scored
