-- uses: exclusion_flag_lists
SELECT step, criterion,
       (SELECT count(*) FROM exclusion_flag_lists WHERE coalesce(removed_at_step, 8) > step)
           AS n_remaining
FROM (VALUES (0, 'sepsis3_first_stay'), (1, '+ excl_icu_lt_24h'), (2, '+ excl_missing_creat'),
             (3, '+ excl_egfr_lt_15'), (4, '+ excl_rrt_baseline'), (5, '+ excl_aki_baseline'),
             (6, '+ excl_death_24h'), (7, '+ excl_no_aki_measurement (cohorte final)'))
     AS steps(step, criterion)
