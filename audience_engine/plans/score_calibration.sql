-- First contact of each renter and campaign: its score then, and an application within 30 days.
WITH contacts AS (
    SELECT DISTINCT ON (campaign_id, renter_id) campaign_id, renter_id, sent_at, run_date
    FROM delivery_log WHERE outcome = 'sent' AND renter_id IS NOT NULL
    ORDER BY campaign_id, renter_id, sent_at, run_date
),
scored AS (
    SELECT c.*, s.model_version, s.predicted_conversion_probability AS p,
           row_number() OVER (
               PARTITION BY c.campaign_id, c.renter_id
               ORDER BY s.scored_at DESC, CASE WHEN isnan(p) THEN NULL ELSE p END DESC NULLS LAST,
                        s.model_version DESC NULLS LAST, isnan(p) DESC NULLS LAST) AS place
    FROM contacts c
    JOIN renter_send_scores s
      ON s.renter_id = c.renter_id AND s.scored_at <= c.sent_at
     AND CAST(timezone('UTC', s.scored_at) AS DATE) = c.run_date
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM renter_activity a
        WHERE a.renter_id = k.renter_id AND a.event_type = 'application_start'
          AND a.event_timestamp > k.sent_at AND a.event_timestamp <= k.sent_at + INTERVAL 30 DAY) AS converted
    FROM scored k WHERE place = 1 AND p IS NOT NULL AND NOT isnan(p)
)
SELECT campaign_id, model_version,
       len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda x: x <= p))::INTEGER AS band,
       count(*) AS contacts, avg(p) AS mean_predicted, count(*) FILTER (converted) AS conversions,
       count(*) FILTER (converted) / count(*) AS conversion_rate
FROM judged GROUP BY ALL
