-- Stored activity rows: those with an id, a type and a time, plus their UTC event date.
SELECT renter_id, event_type, event_timestamp, property_id, channel, utm_source,
       CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date
FROM renter_activity
WHERE renter_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
