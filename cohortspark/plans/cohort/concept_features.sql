-- uses: baseline_doses
-- It also reads the table concept_sets, of kind, concept and pattern.
WITH facts AS (
    SELECT *, row_number() OVER () AS fact
    FROM (
        SELECT stay_id, 'term' AS kind, name AS text FROM baseline_doses
        UNION ALL
        SELECT stay_id, 'code', icd_code
        FROM icustay_detail JOIN icd_codes USING (hadm_id)
        WHERE code_kind = 'diagnosis'
    )
), matches AS (
    SELECT kind, text, concept, pattern
    FROM (SELECT DISTINCT kind, text FROM facts) JOIN concept_sets USING (kind)
    WHERE IF(kind = 'code', starts_with(text, pattern), contains(text, pattern))
      AND concept IS NOT NULL
)
SELECT stay_id, kind, concept, count(DISTINCT fact) AS n_rows, count(DISTINCT pattern) AS n_patterns
FROM facts JOIN matches USING (kind, text)
GROUP BY ALL
