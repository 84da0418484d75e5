SELECT stay_id,
       (SELECT max((left(icd_code, 3) IN ('401', '402', '403', '404', '405',
                                          'I10', 'I11', 'I12', 'I13', 'I14', 'I15')) IS TRUE)::INT
        FROM icd_codes c WHERE c.hadm_id = s.hadm_id AND code_kind = 'diagnosis') AS hypertension
FROM icustay_detail s
