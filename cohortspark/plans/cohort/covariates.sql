-- uses: cohort, stay_features, hypertension_flag, bypass_surgery_flag, baseline_event_flags
-- uses: cotreatment_flags, first_day_rdw
SELECT stay_id, weight, heart_failure, ami, ckd, diabetes, hypertension, sofa, sapsii, cci,
       heart_rate, systolic, diastolic, respiratory_rate, temperature, spo2, creatinine, bun,
       platelet, wbc, rdw, hemoglobin, hematocrit, glucose, calcium, bicarbonate, sodium, potassium,
       chloride, inr, pt, ptt, urine_output_24h, ventilation, vasopressor, loop_diuretics,
       nephrotoxic_antibiotics, cabg, insulin, platelet_infusion, egfr
FROM (SELECT stay_id, egfr_baseline AS egfr FROM cohort)
NATURAL JOIN stay_features
NATURAL JOIN hypertension_flag
NATURAL JOIN bypass_surgery_flag
NATURAL JOIN baseline_event_flags
NATURAL JOIN cotreatment_flags
NATURAL LEFT JOIN first_day_rdw
