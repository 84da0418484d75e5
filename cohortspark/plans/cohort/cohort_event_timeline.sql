-- uses: cohort
SELECT stay_id, source, event_time,
       date_sub('microsecond', icu_intime, event_time) / 3.6e9 AS hours_from_admission,
       CASE WHEN hours_from_admission < 0 THEN 'before'
            WHEN hours_from_admission <= 24 THEN 'baseline'
            WHEN event_time <= icu_outtime THEN 'follow_up'
            ELSE 'after' END AS phase,
       label, IF(isfinite(value), value, NULL) AS value
FROM cohort JOIN (
    SELECT stay_id, 'labevents' AS source, charttime AS event_time, label, valuenum AS value
    FROM cohort JOIN labevents USING (subject_id) LEFT JOIN d_items USING (itemid)
    UNION ALL
    SELECT stay_id, 'prescriptions', starttime, drug, NULL
    FROM cohort JOIN prescriptions USING (hadm_id)
    UNION ALL
    SELECT stay_id, 'inputevents', starttime, label, NULL
    FROM inputevents LEFT JOIN d_items USING (itemid)
    UNION ALL
    SELECT stay_id, 'kdigo_stages', charttime, NULL, aki_stage FROM kdigo_stages
    UNION ALL
    SELECT stay_id, 'organ_support', charttime, ventilation_status, dialysis_active
    FROM organ_support
) USING (stay_id)
WHERE event_time IS NOT NULL
