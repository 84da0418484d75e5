WITH classes(term_class, source, terms) AS (
    VALUES ('beta_blocker', 'prescriptions', 'labetalol|metoprolol|esmolol'),
           ('beta_blocker', 'inputevents', 'labetalol|metoprolol|esmolol'),
           ('vasopressor', 'inputevents',
            'norepinephrine|epinephrine|dopamine|phenylephrine|vasopressin'),
           ('loop_diuretics', 'prescriptions', 'furosemide|bumetanide|torsemide|ethacrynic'),
           ('nephrotoxic_antibiotics', 'prescriptions',
            'vancomycin|gentamicin|tobramycin|amikacin'),
           ('insulin', 'prescriptions', 'insulin'),
           ('platelet_infusion', 'inputevents', 'platelet'),
           ('cabg', 'icd_codes', 'coronary artery bypass')
), texts(source, matched_text) AS (
    SELECT 'prescriptions', drug FROM prescriptions
    UNION ALL
    SELECT 'inputevents', label FROM inputevents NATURAL JOIN d_items
    UNION ALL
    SELECT 'icd_codes', long_title FROM icd_codes NATURAL JOIN d_icd_procedures
    WHERE code_kind = 'procedure'
)
SELECT term_class, source, matched_text, count(*) AS n_rows
FROM texts JOIN classes USING (source)
WHERE regexp_matches(lower(matched_text), terms)
GROUP BY ALL
