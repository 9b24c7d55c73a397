-- Every sending segment's audience on 2025-06-30.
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
seg AS (
    SELECT s.*, string_split(model_table, '.')[2] AS tbl
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_same FROM segments) s
    WHERE id IS NOT NULL AND campaign_id IS NOT NULL AND sql_template IS NOT NULL AND model_table IS NOT NULL
      AND threshold IS NOT NULL AND freshness_sla IS NOT NULL AND on_model_missing IS NOT NULL
      AND n_same = 1 AND threshold BETWEEN 0 AND 1 AND freshness_sla > 0
      AND on_model_missing IN ('wait', 'skip', 'fallback_unscored')
      AND regexp_full_match(model_table, '[^.]+[.][^.]+')
),
resolved AS (
    SELECT id AS segment_id, campaign_id, sql_template, model_version_pin, threshold,
           coalesce(tbl = 'renter_send_scores' AND EXISTS (
               SELECT 1 FROM renter_send_scores r
               WHERE r.scored_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND r.scored_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
                 AND (seg.model_version_pin IS NULL OR r.model_version = seg.model_version_pin)), false) AS fresh,
           on_model_missing, freshness_sla
    FROM seg
),
actions AS (
    SELECT *, CASE WHEN sql_template = 'sql/audience_unscored.sql' OR fresh THEN 'send'
                   WHEN on_model_missing = 'wait' THEN
                        CASE WHEN TIMESTAMPTZ '2025-06-30 08:00:00+00'
                                  < TIMESTAMPTZ '2025-06-30 05:00:00+00' + to_microseconds(CAST(freshness_sla * 3600000000 AS BIGINT))
                             THEN 'wait' ELSE 'fail' END
                   ELSE on_model_missing END AS action
    FROM resolved
),
cands AS (
    SELECT a.segment_id, a.campaign_id, a.threshold, r.*
    FROM actions a JOIN renter_send_scores r
      ON (a.model_version_pin IS NULL OR r.model_version = a.model_version_pin)
    WHERE a.action = 'send' AND a.sql_template <> 'sql/audience_unscored.sql'
      AND r.renter_id IS NOT NULL
      AND r.scored_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND r.scored_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY segment_id, renter_id
            ORDER BY scored_at DESC,
                     CASE WHEN isnan(predicted_conversion_probability) THEN NULL
                          ELSE predicted_conversion_probability END DESC NULLS LAST,
                     model_version DESC NULLS LAST,
                     isnan(predicted_conversion_probability) DESC NULLS LAST) AS rn
        FROM cands) x
    WHERE rn = 1
),
seg_aud AS (
    SELECT l.segment_id, l.campaign_id, a.*, l.predicted_conversion_probability, l.model_version
    FROM audience a JOIN latest l ON l.renter_id = a.renter_id
    WHERE l.predicted_conversion_probability IS NOT NULL AND NOT isnan(l.predicted_conversion_probability)
      AND l.predicted_conversion_probability >= l.threshold
    UNION ALL
    SELECT s.segment_id, s.campaign_id, a.*, CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR)
    FROM actions s, audience a
    WHERE s.action = 'fallback_unscored' OR (s.action = 'send' AND s.sql_template = 'sql/audience_unscored.sql')
)
SELECT * FROM seg_aud
