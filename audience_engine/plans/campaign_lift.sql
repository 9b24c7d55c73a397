-- Contacts up to 2025-05-31 and their peers, listed one by one.
WITH sent AS (
    SELECT DISTINCT campaign_id, renter_id, run_date FROM delivery_log
    WHERE outcome = 'sent' AND renter_id IS NOT NULL
),
first AS (
    SELECT campaign_id, renter_id, min(run_date) AS run_date FROM sent
    GROUP BY ALL HAVING min(run_date) <= DATE '2025-05-31'
),
events AS (
    SELECT renter_id, event_type, timezone('UTC', event_timestamp) AS ts FROM renter_activity
    WHERE renter_id IS NOT NULL
),
counts AS (
    SELECT d.run_date, renter_id, count(*) AS n
    FROM (SELECT DISTINCT run_date FROM first) d
    JOIN events e ON event_type = 'search' AND ts >= d.run_date - INTERVAL 90 DAY AND ts < d.run_date
    GROUP BY ALL HAVING count(*) >= 3
),
judged AS (
    SELECT c.*,
           EXISTS (SELECT 1 FROM sent s WHERE s.renter_id = c.renter_id
                   AND s.run_date BETWEEN c.run_date - INTERVAL 30 DAY AND c.run_date + INTERVAL 30 DAY) AS contacted,
           EXISTS (SELECT 1 FROM events e WHERE e.renter_id = c.renter_id AND e.event_type = 'application_start'
                   AND e.ts >= c.run_date + INTERVAL 1 DAY AND e.ts < c.run_date + INTERVAL 31 DAY) AS converts
    FROM counts c
),
peers AS (
    SELECT run_date, n, avg(converts::INTEGER) AS share FROM judged WHERE NOT contacted GROUP BY ALL
)
SELECT campaign_id, count(*) AS contacts, count(share) AS matched,
       count(*) FILTER (converts AND share IS NOT NULL) AS conversions,
       coalesce(sum(share), 0) AS expected_conversions,
       count(*) FILTER (converts AND share IS NOT NULL) / nullif(sum(share), 0) AS lift
FROM first JOIN judged USING (run_date, renter_id) LEFT JOIN peers USING (run_date, n)
GROUP BY campaign_id
