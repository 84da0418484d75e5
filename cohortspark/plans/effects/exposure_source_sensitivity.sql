-- uses: outcome, baseline_doses
-- then: odds_ratio_estimates
WITH found AS (
    SELECT aki, count(*) FILTER (source = 'prescriptions') > 0 AS ordered,
           count(*) FILTER (source = 'inputevents') > 0 AS infused
    FROM outcome
    LEFT JOIN (FROM baseline_doses WHERE regexp_matches(name, 'labetalol|metoprolol|esmolol'))
        USING (stay_id)
    GROUP BY stay_id, aki
)
SELECT definition,
       count(*) FILTER (treated AND aki = 1) AS treated_aki,
       count(*) FILTER (treated AND aki = 0) AS treated_no_aki,
       count(*) FILTER (NOT treated AND aki = 1) AS control_aki,
       count(*) FILTER (NOT treated AND aki = 0) AS control_no_aki
FROM unnest(['prescriptions', 'inputevents', 'either', 'both']) AS listed(definition)
LEFT JOIN (
    SELECT aki, unnest(['prescriptions', 'inputevents', 'either', 'both']) AS definition,
           unnest([ordered, infused, ordered OR infused, ordered AND infused]) AS treated
    FROM found
) USING (definition)
GROUP BY definition
