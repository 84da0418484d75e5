SELECT table_name, key_column, count(*) AS n_rows, count(DISTINCT key) AS n_keys
FROM (
    SELECT 'icustay_detail', 'stay_id', stay_id FROM icustay_detail
    UNION ALL SELECT 'sepsis3', 'stay_id', stay_id FROM sepsis3
    UNION ALL SELECT 'first_day_summary', 'stay_id', stay_id FROM first_day_summary
    UNION ALL SELECT 'kdigo_stages', 'stay_id', stay_id FROM kdigo_stages
    UNION ALL SELECT 'organ_support', 'stay_id', stay_id FROM organ_support
    UNION ALL SELECT 'inputevents', 'stay_id', stay_id FROM inputevents
    UNION ALL SELECT 'charlson', 'hadm_id', hadm_id FROM charlson
    UNION ALL SELECT 'prescriptions', 'hadm_id', hadm_id FROM prescriptions
    UNION ALL SELECT 'icd_codes', 'hadm_id', hadm_id FROM icd_codes
    UNION ALL SELECT 'labevents', 'subject_id', subject_id FROM labevents
) AS keyed (table_name, key_column, key)
GROUP BY ALL
