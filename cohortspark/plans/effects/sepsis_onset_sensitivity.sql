-- uses: treated_outcomes
-- then: odds_ratio_estimates
SELECT CASE WHEN sofa_time > icu_intime + INTERVAL 1 DAY THEN 'after_landmark'
            WHEN sofa_time >= icu_intime THEN 'baseline'
            WHEN sofa_time < icu_intime THEN 'before_admission'
            ELSE 'unknown' END AS onset,
       count(*) AS n,
       count(*) FILTER (beta_blocker = 1 AND aki = 1) AS treated_aki,
       count(*) FILTER (beta_blocker = 1 AND aki = 0) AS treated_no_aki,
       count(*) FILTER (beta_blocker = 0 AND aki = 1) AS control_aki,
       count(*) FILTER (beta_blocker = 0 AND aki = 0) AS control_no_aki
FROM treated_outcomes JOIN icustay_detail USING (stay_id) JOIN sepsis3 USING (stay_id)
GROUP BY onset
