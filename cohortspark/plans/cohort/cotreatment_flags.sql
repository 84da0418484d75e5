-- uses: baseline_doses
SELECT stay_id,
       regexp_matches(infused, 'norepinephrine|epinephrine|dopamine|phenylephrine|vasopressin')::INT
           AS vasopressor,
       regexp_matches(ordered, 'furosemide|bumetanide|torsemide|ethacrynic')::INT AS loop_diuretics,
       regexp_matches(ordered, 'vancomycin|gentamicin|tobramycin|amikacin')::INT
           AS nephrotoxic_antibiotics,
       contains(ordered, 'insulin')::INT AS insulin,
       contains(infused, 'platelet')::INT AS platelet_infusion
FROM (
    SELECT stay_id,
           coalesce(string_agg(name) FILTER (source = 'prescriptions'), '') AS ordered,
           coalesce(string_agg(name) FILTER (source = 'inputevents'), '') AS infused
    FROM icustay_detail LEFT JOIN baseline_doses USING (stay_id)
    GROUP BY stay_id
)
