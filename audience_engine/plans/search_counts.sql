-- Searches per renter in the 90 days before 2025-06-30, kept at three or more.
WITH counts AS (
    SELECT renter_id, count(*) AS search_count
    FROM renter_activity
    WHERE event_type = 'search' AND renter_id IS NOT NULL
      AND event_timestamp >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2025-06-30 00:00:00+00'
    GROUP BY renter_id
    HAVING count(*) >= 3
)
SELECT * FROM counts
