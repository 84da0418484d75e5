-- uses: flagged_signups
-- then: odds_ratio_estimates
SELECT count(*) AS n,
       count(*) FILTER (treated AND event) AS treated_event,
       count(*) FILTER (treated AND NOT event) AS treated_no_event,
       count(*) FILTER (NOT treated AND event) AS control_event,
       count(*) FILTER (NOT treated AND NOT event) AS control_no_event
FROM flagged_signups
WHERE removed_at_step IS NULL
