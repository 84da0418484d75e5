-- uses: covariate_order, baseline_characteristics
SELECT variable, mean_treated, mean_control, smd, abs(smd) < 0.1 AS balanced,
       row_number() OVER (ORDER BY round(abs(smd), 9) DESC NULLS LAST, place)::INT AS sort_order
FROM (
    SELECT v.variable, place, t.mean AS mean_treated, c.mean AS mean_control,
           IF(continuous, t.sd ** 2 + c.sd ** 2, t.mean * (1 - t.mean) + c.mean * (1 - c.mean))
               AS variances,
           (t.mean - c.mean) / sqrt(nullif(variances, 0) / 2) AS smd
    FROM covariate_order v
    LEFT JOIN baseline_characteristics t ON t.variable = v.variable AND t.beta_blocker = 1
    LEFT JOIN baseline_characteristics c ON c.variable = v.variable AND c.beta_blocker = 0
)
