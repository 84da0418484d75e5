-- uses: eligible_stays, baseline_egfr, baseline_event_flags, followup_coverage
SELECT eligible_stays.*, baseline_creat, egfr_baseline,
       excl_icu_lt_24h:
           date_trunc('hour', icu_outtime) < date_trunc('hour', icu_intime) + INTERVAL 1 DAY,
       excl_missing_creat: baseline_creat IS NULL,
       excl_egfr_lt_15: egfr_baseline < 15,
       excl_rrt_baseline: rrt_baseline = 1,
       excl_aki_baseline: aki_baseline = 1,
       excl_death_24h: (dod::TIMESTAMP BETWEEN icu_intime AND icu_intime + INTERVAL 1 DAY) IS TRUE,
       excl_no_aki_measurement: status = 'no_data'
FROM eligible_stays
JOIN (SELECT stay_id, dod FROM icustay_detail) USING (stay_id)
JOIN baseline_event_flags USING (stay_id)
JOIN followup_coverage USING (stay_id)
LEFT JOIN baseline_egfr USING (stay_id)
