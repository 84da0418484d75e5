-- uses: covariate_order, covariate_cells
SELECT variable, low_fence, high_fence, min(value) AS lowest, max(value) AS highest,
       count(*) FILTER (value < low_fence) AS n_low, count(*) FILTER (value > high_fence) AS n_high,
       count(*) FILTER (beta_blocker = 1 AND (value < low_fence OR value > high_fence)) AS n_treated
FROM covariate_cells JOIN (
    SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           round(4 * q1 - 3 * q3, 9) AS low_fence, round(4 * q3 - 3 * q1, 9) AS high_fence
    FROM covariate_cells JOIN covariate_order USING (variable)
    WHERE continuous AND value IS NOT NULL
    GROUP BY variable
) USING (variable)
GROUP BY variable, low_fence, high_fence
