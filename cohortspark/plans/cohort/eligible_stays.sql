SELECT s.subject_id, hadm_id, stay_id, gender, admission_age, race, icu_intime, icu_outtime,
       los_icu, hospital_expire_flag, sofa_score AS sofa_at_sepsis_onset
FROM icustay_detail s JOIN sepsis3 screened USING (stay_id)
WHERE screened.sepsis3 AND first_hosp_stay AND first_icu_stay
  AND admission_age >= 18 AND NOT isnan(admission_age)
