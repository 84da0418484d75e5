-- uses: cohort, exposure
SELECT code_group, n_treated, n_control,
       (p1 - p0) / nullif(sqrt((p1 * (1 - p1) + p0 * (1 - p0)) / 2), 0) AS smd
FROM (
    SELECT left(icd_code, 3) AS code_group,
           count(DISTINCT stay_id) FILTER (beta_blocker = 1) AS n_treated,
           count(DISTINCT stay_id) FILTER (beta_blocker = 0) AS n_control,
           n_treated / (SELECT nullif(count(*), 0) FROM exposure WHERE beta_blocker = 1) AS p1,
           n_control / (SELECT nullif(count(*), 0) FROM exposure WHERE beta_blocker = 0) AS p0
    FROM cohort JOIN exposure USING (stay_id) JOIN icd_codes USING (hadm_id)
    WHERE code_kind = 'diagnosis' AND icd_code IS NOT NULL
    GROUP BY code_group
)
