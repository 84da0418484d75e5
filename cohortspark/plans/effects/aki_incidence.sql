-- uses: treated_outcomes
SELECT beta_blocker, count(*) AS n_stays, sum(aki)::BIGINT AS n_aki,
       count(*) FILTER (max_aki_stage = 1) AS n_stage_1,
       count(*) FILTER (max_aki_stage = 2) AS n_stage_2,
       count(*) FILTER (max_aki_stage >= 3) AS n_stage_3,
       avg(aki) AS risk, sum(hours_to_event)::BIGINT AS hours_at_risk,
       1000 * n_aki / nullif(hours_at_risk, 0) AS rate_per_1000_hours,
       quantile_cont(hours_to_event::DOUBLE, 0.5) FILTER (aki = 1) AS median_hours_to_aki
FROM treated_outcomes
GROUP BY beta_blocker
