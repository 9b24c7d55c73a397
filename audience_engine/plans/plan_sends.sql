-- Send plan for winback_sms_v3_shadow on 2025-06-30: disposition and batch of 100.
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
kv AS (
    SELECT d.doc_path, k, json_extract(d.body, '$."' || k || '"') AS v
    FROM sent_ledger_docs d, unnest(json_keys(d.body)) t(k)
    WHERE json_valid(d.body) AND json_type(d.body) = 'OBJECT'
),
bad_docs AS (
    SELECT DISTINCT doc_path FROM kv
    WHERE json_type(v) <> 'ARRAY'
       OR NOT coalesce(list_bool_and(list_transform(json_extract(v, '$[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
),
legacy AS (
    SELECT DISTINCT k AS campaign_id, unnest(json_extract_string(v, '$[*]')) AS renter_id
    FROM kv WHERE doc_path NOT IN (SELECT doc_path FROM bad_docs)
),
ledger AS (
    SELECT campaign_id, renter_id FROM delivery_log WHERE outcome = 'sent' AND renter_id IS NOT NULL
    UNION
    SELECT campaign_id, renter_id FROM legacy
),
sent AS (SELECT DISTINCT renter_id FROM ledger WHERE campaign_id = 'winback_sms_v3_shadow'),
labelled AS (
    SELECT s.*,
           CASE WHEN s.renter_id IS NULL THEN 'missing_renter_id'
                WHEN s.renter_id IN (SELECT renter_id FROM sent) THEN 'already_sent'
                WHEN row_number() OVER (
                         PARTITION BY s.renter_id
                         ORDER BY s.predicted_conversion_probability DESC, s.renter_id, s.last_login NULLS FIRST,
                                  s.email NULLS FIRST, s.phone NULLS FIRST) > 1 THEN 'duplicate'
                ELSE 'pending' END AS disposition
    FROM scored s
),
ranked AS (
    SELECT *, row_number() OVER (
                  ORDER BY predicted_conversion_probability DESC, renter_id, last_login NULLS FIRST,
                           email NULLS FIRST, phone NULLS FIRST) - 1 AS send_rank
    FROM labelled WHERE disposition = 'pending'
),
plan AS (
    SELECT renter_id, email, phone, predicted_conversion_probability, disposition, send_rank,
           CAST(send_rank // 100 AS BIGINT) AS batch_id
    FROM ranked
    UNION ALL
    SELECT renter_id, email, phone, predicted_conversion_probability, disposition, NULL, CAST(NULL AS BIGINT)
    FROM labelled WHERE disposition <> 'pending'
)
SELECT renter_id, predicted_conversion_probability, disposition, batch_id FROM plan
