SELECT stay_id, charttime, aki_stage
FROM icustay_detail JOIN kdigo_stages USING (stay_id)
WHERE charttime > icu_intime + INTERVAL 1 DAY AND charttime <= icu_outtime
