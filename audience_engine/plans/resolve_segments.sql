-- Action per valid segment on 2025-06-30 (run started 05:00, decided at 08:00 UTC).
WITH seg AS (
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
)
SELECT segment_id, campaign_id, fresh, action FROM actions
