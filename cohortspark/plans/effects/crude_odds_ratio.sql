-- uses: treated_outcomes
-- then: odds_ratio_estimates
SELECT count(*) AS n,
       count(*) FILTER (treated AND aki = 1) AS treated_aki,
       count(*) FILTER (treated AND aki = 0) AS treated_no_aki,
       count(*) FILTER (NOT treated AND aki = 1) AS control_aki,
       count(*) FILTER (NOT treated AND aki = 0) AS control_no_aki
FROM (SELECT beta_blocker = 1 AS treated, aki FROM treated_outcomes)
