-- uses: source_tables
WITH records(table_name, key, record) AS (
    SELECT 'icustay_detail', json_array(stay_id), to_json(r) FROM icustay_detail r
    UNION ALL
    SELECT 'sepsis3', json_array(stay_id), to_json(r) FROM sepsis3 r
    UNION ALL
    SELECT 'first_day_summary', json_array(stay_id), to_json(r) FROM first_day_summary r
    UNION ALL
    SELECT 'charlson', json_array(hadm_id), to_json(r) FROM charlson r
    UNION ALL
    SELECT 'labevents', json_array(labevent_id), to_json(r) FROM labevents r
    UNION ALL
    SELECT 'kdigo_stages', json_array(stay_id, charttime), to_json(r) FROM kdigo_stages r
    UNION ALL
    SELECT 'organ_support', to_json(r), to_json(r) FROM organ_support r
    UNION ALL
    SELECT 'prescriptions', to_json(r), to_json(r) FROM prescriptions r
    UNION ALL
    SELECT 'inputevents', to_json(r), to_json(r) FROM inputevents r
    UNION ALL
    SELECT 'icd_codes', to_json(r), to_json(r) FROM icd_codes r
    UNION ALL
    SELECT 'd_items', json_array(itemid), to_json(r) FROM d_items r
    UNION ALL
    SELECT 'd_icd_procedures', json_array(icd_code, icd_version), to_json(r) FROM d_icd_procedures r
), keys AS (
    SELECT table_name, count(*) AS n, count(DISTINCT record::TEXT) AS variants
    FROM records
    GROUP BY table_name, key::TEXT
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
       count(*) FILTER (n > 1) AS n_repeated_keys,
       count(*) FILTER (variants > 1) AS n_conflicting_keys, n_rows = n_keys AS is_unique
FROM source_tables LEFT JOIN keys USING (table_name)
GROUP BY table_name
