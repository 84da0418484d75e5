-- Every order and infusion of every stay, with its delay after ICU admission.
SELECT stay_id, 'prescriptions' AS source, lower(drug) AS name, starttime,
       starttime - icu_intime AS delay
FROM icustay_detail JOIN prescriptions USING (hadm_id)
UNION ALL
SELECT stay_id, 'inputevents', lower(label), starttime, starttime - icu_intime
FROM icustay_detail JOIN inputevents USING (stay_id) JOIN d_items USING (itemid)
