-- uses: analysis_table
SELECT stay_id, beta_blocker, aki, COLUMNS(* EXCLUDE (stay_id, beta_blocker, aki))::DOUBLE
FROM (
    SELECT stay_id, beta_blocker, aki, age, weight, heart_rate, systolic, diastolic,
           respiratory_rate, temperature, spo2, sofa, sapsii, cci, creatinine, bun, platelet, wbc,
           rdw, hemoglobin, hematocrit, glucose, calcium, bicarbonate, sodium, potassium, chloride,
           inr, pt, ptt, urine_output_24h, egfr, (gender = 'M') IS TRUE AS gender_male,
           heart_failure, ami, ckd, hypertension, diabetes, ventilation, vasopressor,
           loop_diuretics, nephrotoxic_antibiotics, cabg, insulin, platelet_infusion
    FROM analysis_table
)
