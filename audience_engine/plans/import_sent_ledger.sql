-- Pairs listed by the valid legacy ledger documents.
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
)
SELECT DISTINCT campaign_id, renter_id FROM legacy
