SELECT stay_id,
       EXISTS (FROM organ_support e WHERE e.stay_id = s.stay_id AND dialysis_active = 1
               AND charttime BETWEEN icu_intime AND landmark)::INT AS rrt_baseline,
       EXISTS (FROM kdigo_stages e WHERE e.stay_id = s.stay_id AND aki_stage >= 1
               AND charttime BETWEEN icu_intime AND landmark)::INT AS aki_baseline,
       EXISTS (FROM organ_support e WHERE e.stay_id = s.stay_id AND charttime <= landmark
               AND ventilation_status = 'InvasiveVent')::INT AS ventilation
FROM (SELECT *, icu_intime + INTERVAL 1 DAY AS landmark FROM icustay_detail) s
