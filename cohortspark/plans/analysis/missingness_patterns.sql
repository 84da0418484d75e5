-- uses: covariate_order, covariate_cells
SELECT pattern, n_variables, count(*) AS n_stays, sum(beta_blocker)::BIGINT AS n_treated,
       sum(aki)::BIGINT AS n_aki
FROM (
    SELECT beta_blocker, aki, count_if(value IS NULL)::INT AS n_variables,
           coalesce(string_agg(variable, ',' ORDER BY place) FILTER (value IS NULL), '') AS pattern
    FROM covariate_cells JOIN covariate_order USING (variable)
    GROUP BY stay_id, beta_blocker, aki
)
GROUP BY pattern, n_variables
