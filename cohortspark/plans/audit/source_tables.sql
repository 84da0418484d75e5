-- The source tables, each with the column that links it to the ICU stays, if it has one.
SELECT * FROM (
    VALUES ('icustay_detail', NULL), ('sepsis3', 'stay_id'), ('first_day_summary', 'stay_id'),
           ('charlson', 'hadm_id'), ('labevents', 'subject_id'), ('kdigo_stages', 'stay_id'),
           ('organ_support', 'stay_id'), ('prescriptions', 'hadm_id'), ('inputevents', 'stay_id'),
           ('icd_codes', 'hadm_id'), ('d_items', NULL), ('d_icd_procedures', NULL)
) AS listed(table_name, link)
