-- uses: cohort, baseline_doses
SELECT stay_id,
       regexp_matches(names, 'labetalol|metoprolol|esmolol')::INT AS beta_blocker,
       contains(names, 'labetalol')::INT AS bb_labetalol,
       contains(names, 'metoprolol')::INT AS bb_metoprolol,
       contains(names, 'esmolol')::INT AS bb_esmolol
FROM (
    SELECT stay_id, coalesce(string_agg(name), '') AS names
    FROM cohort LEFT JOIN baseline_doses USING (stay_id)
    GROUP BY stay_id
)
