-- Each registry entry with the rules it breaks, in rule order; valid when it breaks none.
WITH s AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_same FROM segments),
r AS (
    SELECT id, NULLIF(concat_ws('; ',
        CASE WHEN id IS NULL THEN 'id is missing' END,
        CASE WHEN campaign_id IS NULL THEN 'campaign_id is missing' END,
        CASE WHEN sql_template IS NULL THEN 'sql_template is missing' END,
        CASE WHEN model_table IS NULL THEN 'model_table is missing' END,
        CASE WHEN threshold IS NULL THEN 'threshold is missing' END,
        CASE WHEN freshness_sla IS NULL THEN 'freshness_sla is missing' END,
        CASE WHEN on_model_missing IS NULL THEN 'on_model_missing is missing' END,
        CASE WHEN id IS NOT NULL AND n_same > 1 THEN 'id is not unique' END,
        CASE WHEN NOT coalesce(threshold BETWEEN 0 AND 1, true) THEN 'threshold outside [0, 1]' END,
        CASE WHEN NOT coalesce(freshness_sla > 0, true) THEN 'freshness_sla not positive' END,
        CASE WHEN NOT coalesce(on_model_missing IN ('wait', 'skip', 'fallback_unscored'), true)
             THEN 'unknown on_model_missing' END,
        CASE WHEN NOT coalesce(regexp_full_match(model_table, '[^.]+[.][^.]+'), true)
             THEN 'model_table is not dataset.table' END), '') AS reason
    FROM s
)
SELECT id, reason IS NULL AS valid, reason FROM r
