-- uses: source_tables
WITH links(table_name, link, id) AS (
    SELECT 'sepsis3', 'stay_id', stay_id FROM sepsis3
    UNION ALL SELECT 'first_day_summary', 'stay_id', stay_id FROM first_day_summary
    UNION ALL SELECT 'kdigo_stages', 'stay_id', stay_id FROM kdigo_stages
    UNION ALL SELECT 'organ_support', 'stay_id', stay_id FROM organ_support
    UNION ALL SELECT 'inputevents', 'stay_id', stay_id FROM inputevents
    UNION ALL SELECT 'charlson', 'hadm_id', hadm_id FROM charlson
    UNION ALL SELECT 'prescriptions', 'hadm_id', hadm_id FROM prescriptions
    UNION ALL SELECT 'icd_codes', 'hadm_id', hadm_id FROM icd_codes
    UNION ALL SELECT 'labevents', 'subject_id', subject_id FROM labevents
), stay_links AS (
    UNPIVOT (SELECT stay_id, hadm_id, subject_id FROM icustay_detail)
    ON COLUMNS(*) INTO NAME link VALUE id
), keys AS (
    SELECT *, EXISTS (FROM stay_links s WHERE s.link = k.link AND s.id = k.id) AS matched
    FROM (SELECT table_name, link, id, count(*) AS n FROM links GROUP BY ALL) k
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       sum(IF(NOT matched, n, 0))::BIGINT AS n_unmatched_rows,
       (SELECT count(*) FROM stay_links s
        WHERE s.link = k.link
          AND NOT EXISTS (FROM keys o WHERE o.table_name = k.table_name AND o.id = s.id))
           AS n_uncovered_stays,
       coalesce(max(n), 0) AS max_rows_per_key
FROM (FROM source_tables LEFT JOIN keys USING (table_name, link) WHERE link IS NOT NULL) k
GROUP BY table_name, link
