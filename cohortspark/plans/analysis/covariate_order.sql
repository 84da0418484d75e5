-- The covariates in study order. The first 29 are continuous and the rest binary.
SELECT variable, place, place <= 29 AS continuous
FROM unnest([
    'age', 'weight', 'heart_rate', 'systolic', 'diastolic', 'respiratory_rate', 'temperature',
    'spo2', 'sofa', 'sapsii', 'cci', 'creatinine', 'bun', 'platelet', 'wbc', 'rdw', 'hemoglobin',
    'hematocrit', 'glucose', 'calcium', 'bicarbonate', 'sodium', 'potassium', 'chloride', 'inr',
    'pt', 'ptt', 'urine_output_24h', 'egfr', 'gender_male', 'heart_failure', 'ami', 'ckd',
    'hypertension', 'diabetes', 'ventilation', 'vasopressor', 'loop_diuretics',
    'nephrotoxic_antibiotics', 'cabg', 'insulin', 'platelet_infusion'
]) WITH ORDINALITY AS listed(variable, place)
