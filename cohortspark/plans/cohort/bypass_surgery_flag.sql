SELECT stay_id,
       (hadm_id IN (SELECT hadm_id FROM icd_codes NATURAL JOIN d_icd_procedures
                    WHERE code_kind = 'procedure'
                      AND contains(lower(long_title), 'coronary artery bypass')))::INT AS cabg
FROM icustay_detail
