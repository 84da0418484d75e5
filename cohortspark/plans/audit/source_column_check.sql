-- uses: source_tables
-- Each row becomes a JSON object, in which null and NaN are the only unquoted gaps.
WITH records(table_name, record) AS (
    SELECT 'icustay_detail', to_json(r) FROM icustay_detail r
    UNION ALL SELECT 'sepsis3', to_json(r) FROM sepsis3 r
    UNION ALL SELECT 'first_day_summary', to_json(r) FROM first_day_summary r
    UNION ALL SELECT 'charlson', to_json(r) FROM charlson r
    UNION ALL SELECT 'labevents', to_json(r) FROM labevents r
    UNION ALL SELECT 'kdigo_stages', to_json(r) FROM kdigo_stages r
    UNION ALL SELECT 'organ_support', to_json(r) FROM organ_support r
    UNION ALL SELECT 'prescriptions', to_json(r) FROM prescriptions r
    UNION ALL SELECT 'inputevents', to_json(r) FROM inputevents r
    UNION ALL SELECT 'icd_codes', to_json(r) FROM icd_codes r
    UNION ALL SELECT 'd_items', to_json(r) FROM d_items r
    UNION ALL SELECT 'd_icd_procedures', to_json(r) FROM d_icd_procedures r
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record -> '$.*') AS cell
    FROM records
)
SELECT table_name, column_name, count(cells.table_name) AS n_rows,
       n_rows - count(*) FILTER (cell::TEXT NOT IN ('null', 'NaN')) AS n_missing,
       n_missing / nullif(n_rows, 0) AS missing_share
FROM source_tables
JOIN information_schema.columns USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
