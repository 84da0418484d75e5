SELECT stay_id, weight: weight_admit, heart_failure: congestive_heart_failure,
       ami: myocardial_infarct, ckd: renal_disease,
       diabetes: (diabetes_without_cc + diabetes_with_cc > 0)::INT,
       sofa, sapsii, cci: charlson_comorbidity_index,
       heart_rate: heart_rate_min, systolic: sbp_min, diastolic: dbp_min,
       respiratory_rate: resp_rate_min, temperature: temperature_min, spo2: spo2_min,
       creatinine: creatinine_min, bun: bun_min, platelet: platelets_min, wbc: wbc_min,
       hemoglobin: hemoglobin_min, hematocrit: hematocrit_min, glucose: glucose_min,
       calcium: calcium_min, bicarbonate: bicarbonate_min, sodium: sodium_min,
       potassium: potassium_min, chloride: chloride_min, inr: inr_min, pt: pt_min, ptt: ptt_min,
       urine_output_24h: urineoutput
FROM icustay_detail
LEFT JOIN charlson USING (hadm_id)
LEFT JOIN (SELECT IF(isfinite(COLUMNS(*)::DOUBLE), COLUMNS(*), NULL) AS '\0' FROM first_day_summary)
    USING (stay_id)
