-- uses: cohort, exposure, outcome, covariates
SELECT * EXCLUDE (hospital_expire_flag, sofa_at_sepsis_onset, baseline_creat, egfr_baseline)
         RENAME (admission_age AS age)
FROM cohort NATURAL JOIN exposure NATURAL JOIN outcome NATURAL JOIN covariates
