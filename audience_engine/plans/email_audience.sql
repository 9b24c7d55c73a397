-- Unscored email audience of 2025-06-30.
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
      AND email IS NOT NULL AND email <> ''
      AND email_consent
      AND (dnd_until IS NULL OR dnd_until <= TIMESTAMPTZ '2025-06-30 00:00:00+00')
),
audience AS (
    SELECT e.renter_id, e.email, e.phone, e.last_login, c.search_count,
           CAST(date_diff('day', CAST(timezone('UTC', e.last_login) AS DATE), DATE '2025-06-30') AS BIGINT)
               AS days_since_login
    FROM eligible e
    JOIN counts c ON c.renter_id = e.renter_id
    WHERE NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = e.renter_id)
)
SELECT * FROM audience ORDER BY renter_id
