-- Legacy ledger pairs against logged sends per campaign, and logged sends before the
-- newest valid legacy document that the legacy files do not list.
WITH kv AS (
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
cutoff AS (
    SELECT max(written_at) AS cutoff FROM sent_ledger_docs
    WHERE doc_path IN (SELECT doc_path FROM kv) AND doc_path NOT IN (SELECT doc_path FROM bad_docs)
       OR (json_valid(body) AND json_type(body) = 'OBJECT' AND json_keys(body) = [])
),
logged AS (
    SELECT campaign_id, renter_id, min(sent_at) AS first_sent FROM delivery_log
    WHERE outcome = 'sent' AND renter_id IS NOT NULL GROUP BY 1, 2
),
both_sides AS (
    SELECT coalesce(l.campaign_id, g.campaign_id) AS campaign_id, l.first_sent, g.renter_id IS NOT NULL AS in_legacy
    FROM logged l FULL OUTER JOIN (SELECT DISTINCT campaign_id, renter_id FROM legacy) g
      ON l.campaign_id = g.campaign_id AND l.renter_id = g.renter_id
)
SELECT campaign_id,
       CAST(count_if(in_legacy) AS BIGINT) AS legacy_pairs,
       CAST(count_if(first_sent IS NOT NULL) AS BIGINT) AS logged_pairs,
       CAST(count_if(first_sent IS NOT NULL AND in_legacy) AS BIGINT) AS in_both,
       CAST(count_if(in_legacy AND first_sent IS NULL) AS BIGINT) AS legacy_only,
       CAST(count_if(first_sent IS NOT NULL AND NOT in_legacy AND first_sent <= (SELECT cutoff FROM cutoff)) AS BIGINT)
           AS missed_before_cutoff
FROM both_sides GROUP BY campaign_id
