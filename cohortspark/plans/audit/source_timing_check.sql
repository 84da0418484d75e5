SELECT table_name,
       CASE WHEN moment BETWEEN icu_intime AND icu_outtime THEN 'in_stay'
            WHEN moment < icu_intime THEN 'before_admission'
            WHEN moment > icu_outtime THEN 'after_discharge'
            WHEN moment IS NULL THEN 'no_time'
            ELSE 'no_valid_stay' END AS timing,
       count(*) AS n_rows
FROM (
    SELECT 'kdigo_stages' AS table_name, stay_id, charttime AS moment FROM kdigo_stages
    UNION ALL SELECT 'organ_support', stay_id, charttime FROM organ_support
    UNION ALL SELECT 'inputevents', stay_id, starttime FROM inputevents
)
LEFT JOIN (FROM icustay_detail WHERE icu_intime <= icu_outtime) USING (stay_id)
GROUP BY ALL
