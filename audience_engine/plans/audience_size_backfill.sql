-- Audience sizes for each run date from 2025-04-01 to 2025-06-30, one date at a time.
WITH dates AS (
    SELECT CAST(d AS DATE) AS run_date, CAST(d AS TIMESTAMP) AS run_ts
    FROM range(TIMESTAMP '2025-04-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d)
),
act AS (
    SELECT renter_id, timezone('UTC', event_timestamp) AS ts FROM renter_activity
    WHERE event_type = 'search' AND renter_id IS NOT NULL AND event_timestamp IS NOT NULL
),
counts AS (
    SELECT d.run_date, a.renter_id
    FROM dates d JOIN act a ON a.ts >= d.run_ts - INTERVAL 90 DAY AND a.ts < d.run_ts
    GROUP BY d.run_date, a.renter_id
    HAVING count(*) >= 3
),
prof AS (
    SELECT renter_id, timezone('UTC', last_login) AS login, timezone('UTC', dnd_until) AS dnd
    FROM renter_profiles
    WHERE subscription_status = 'churned' AND last_login IS NOT NULL AND phone IS NOT NULL AND phone <> ''
      AND sms_consent AND renter_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = renter_profiles.renter_id)
),
aud AS (
    SELECT d.run_date, p.renter_id
    FROM dates d JOIN prof p ON p.login < d.run_ts - INTERVAL 30 DAY AND (p.dnd IS NULL OR p.dnd <= d.run_ts)
    JOIN counts c ON c.run_date = d.run_date AND c.renter_id = p.renter_id
),
latest AS (
    SELECT * FROM (
        SELECT renter_id, CAST(timezone('UTC', scored_at) AS DATE) AS day, predicted_conversion_probability AS p,
               row_number() OVER (
                   PARTITION BY renter_id, CAST(timezone('UTC', scored_at) AS DATE)
                   ORDER BY scored_at DESC,
                            CASE WHEN isnan(predicted_conversion_probability) THEN NULL
                                 ELSE predicted_conversion_probability END DESC NULLS LAST,
                            model_version DESC NULLS LAST,
                            isnan(predicted_conversion_probability) DESC NULLS LAST) AS rn
        FROM renter_send_scores WHERE renter_id IS NOT NULL) x
    WHERE rn = 1
)
SELECT d.run_date,
       (SELECT count(*) FROM aud a WHERE a.run_date = d.run_date) AS audience_rows,
       (SELECT count(*) FROM aud a JOIN latest l ON l.renter_id = a.renter_id AND l.day = a.run_date
         WHERE a.run_date = d.run_date AND l.p IS NOT NULL AND NOT isnan(l.p) AND l.p >= 0.30) AS scored_rows
FROM dates d
