-- uses: cohort_raw
-- Each eligible stay's flags as a list, and the first that is not false.
SELECT stay_id, flags, list_position([flag IS NOT FALSE FOR flag IN flags], true) AS removed_at_step
FROM (SELECT stay_id, [*COLUMNS('^excl_')] AS flags FROM cohort_raw)
