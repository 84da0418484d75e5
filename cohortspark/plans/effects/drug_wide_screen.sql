-- uses: outcome, baseline_doses
-- then: odds_ratio_estimates
SELECT trim(name, ' ') AS drug_name,
       count(DISTINCT stay_id) FILTER (aki = 1) AS treated_aki,
       count(DISTINCT stay_id) FILTER (aki = 0) AS treated_no_aki,
       (SELECT count(*) FROM outcome WHERE aki = 1) - treated_aki AS control_aki,
       (SELECT count(*) FROM outcome WHERE aki = 0) - treated_no_aki AS control_no_aki
FROM outcome JOIN baseline_doses USING (stay_id)
WHERE source = 'prescriptions' AND drug_name != ''
GROUP BY drug_name
