-- uses: cohort_raw
SELECT count(*) AS n_sepsis3_first_stay, count(nullif(COLUMNS('^excl_.*'), false)) AS '\0'
FROM cohort_raw
