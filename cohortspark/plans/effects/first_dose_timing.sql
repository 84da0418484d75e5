-- uses: treated_outcomes, baseline_doses
-- then: odds_ratio_estimates
SELECT least(6 * floor(epoch(delay) / 21600), 18)::INT AS from_hour,
       count(*) FILTER (aki = 1) AS treated_aki,
       count(*) FILTER (aki = 0) AS treated_no_aki,
       (SELECT count(*) FROM treated_outcomes WHERE beta_blocker = 0 AND aki = 1) AS control_aki,
       (SELECT count(*) FROM treated_outcomes WHERE beta_blocker = 0 AND aki = 0) AS control_no_aki
FROM treated_outcomes JOIN (
    SELECT stay_id, min(delay) AS delay
    FROM baseline_doses
    WHERE regexp_matches(name, 'labetalol|metoprolol|esmolol')
    GROUP BY stay_id
) USING (stay_id)
GROUP BY from_hour
