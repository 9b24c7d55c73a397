-- Each valid segment's decision and audience size from 2025-04-01 to 2025-06-30, one date at a time.
WITH dates AS (
    SELECT CAST(d AS DATE) AS run_date, CAST(d AS TIMESTAMP) AS run_ts
    FROM range(TIMESTAMP '2025-04-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d)
),
counts AS (
    SELECT run_date, run_ts, renter_id
    FROM dates JOIN renter_activity a
      ON event_type = 'search' AND timezone('UTC', event_timestamp) >= run_ts - INTERVAL 90 DAY
     AND timezone('UTC', event_timestamp) < run_ts
    GROUP BY ALL HAVING count(*) >= 3
),
audience AS (
    SELECT run_date, renter_id FROM counts JOIN renter_profiles p USING (renter_id)
    WHERE subscription_status = 'churned' AND timezone('UTC', last_login) < run_ts - INTERVAL 30 DAY
      AND phone <> '' AND sms_consent AND (dnd_until IS NULL OR timezone('UTC', dnd_until) <= run_ts)
      AND NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id)
),
scores AS (
    SELECT *, timezone('UTC', scored_at) AS landed, CAST(timezone('UTC', scored_at) AS DATE) AS run_date,
           CASE WHEN NOT isnan(predicted_conversion_probability) THEN predicted_conversion_probability END AS p,
           isnan(predicted_conversion_probability) AS is_nan
    FROM renter_send_scores
),
seg AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_same FROM segments)
    WHERE id IS NOT NULL AND campaign_id IS NOT NULL AND sql_template IS NOT NULL AND n_same = 1
      AND threshold BETWEEN 0 AND 1 AND freshness_sla > 0
      AND on_model_missing IN ('wait', 'skip', 'fallback_unscored')
      AND regexp_full_match(model_table, '[^.]+[.][^.]+')
),
timed AS (
    SELECT seg.*, run_date, run_ts + INTERVAL 5 HOUR AS start,
           run_ts + INTERVAL 5 HOUR + to_microseconds(CAST(freshness_sla * 3600000000 AS BIGINT)) AS deadline,
           sql_template = 'sql/audience_unscored.sql' AS unscored,
           CASE WHEN sql_template = 'sql/audience_unscored.sql' THEN run_ts + INTERVAL 5 HOUR
                ELSE (SELECT min(landed) FROM scores s WHERE s.run_date = dates.run_date
                      AND string_split(model_table, '.')[2] = 'renter_send_scores'
                      AND (model_version_pin IS NULL OR s.model_version = model_version_pin)) END AS ready
    FROM seg, dates
),
decided AS (
    SELECT *, CASE WHEN ready <= deadline THEN 'send' WHEN on_model_missing = 'wait' THEN 'fail'
                   ELSE on_model_missing END AS action,
           CASE WHEN ready <= deadline THEN greatest(start, ready) ELSE deadline END AS decided_at
    FROM timed
),
latest AS (
    SELECT d.run_date, d.id, d.threshold, s.renter_id, s.p
    FROM decided d JOIN scores s
      ON s.run_date = d.run_date AND s.landed <= d.decided_at
     AND (d.model_version_pin IS NULL OR s.model_version = d.model_version_pin)
    WHERE d.action = 'send' AND NOT d.unscored
    QUALIFY row_number() OVER (PARTITION BY d.run_date, d.id, s.renter_id
                               ORDER BY s.landed DESC, s.p DESC NULLS LAST, s.model_version DESC NULLS LAST,
                                        s.is_nan DESC NULLS LAST) = 1
),
scored AS (
    SELECT run_date, id, count(*) AS n FROM latest JOIN audience USING (run_date, renter_id)
    WHERE p >= threshold GROUP BY ALL
),
whole AS (SELECT run_date, count(*) AS n FROM audience GROUP BY ALL)
SELECT d.run_date, d.id AS segment_id, d.campaign_id, d.action, timezone('UTC', d.decided_at) AS decided_at,
       CAST(coalesce(CASE WHEN d.action = 'fallback_unscored' OR d.action = 'send' AND d.unscored THEN whole.n
                          WHEN d.action = 'send' THEN scored.n END, 0) AS BIGINT) AS audience_size
FROM decided d LEFT JOIN whole USING (run_date) LEFT JOIN scored ON scored.run_date = d.run_date AND scored.id = d.id
