-- uses: cohort_raw
SELECT COLUMNS(lambda name: NOT starts_with(name, 'excl_'))
FROM cohort_raw
WHERE NOT COLUMNS('^excl_')
