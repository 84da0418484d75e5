-- Every finite lab result of every stay's first day.
SELECT stay_id, labevent_id, itemid, lower(label) AS test, charttime, valuenum
FROM icustay_detail JOIN labevents USING (subject_id) LEFT JOIN d_items USING (itemid)
WHERE isfinite(valuenum) AND charttime >= icu_intime AND charttime <= icu_intime + INTERVAL 1 DAY
