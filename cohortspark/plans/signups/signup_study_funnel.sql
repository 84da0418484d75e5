-- uses: flagged_signups
SELECT step::INT AS step,
       (SELECT count(*) FROM flagged_signups WHERE coalesce(removed_at_step, 8) > step)
           AS n_remaining
FROM range(8) AS steps(step)
