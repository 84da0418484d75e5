-- uses: analysis_table
SELECT variable, level, n_treated, n_control, share_treated: t, share_control: c,
       smd: (t - c) / sqrt(nullif(t * (1 - t) + c * (1 - c), 0) / 2),
       variable_smd: sqrt(
           sum((t - c) ** 2 / (t + c)) OVER () / nullif(sum(t * c / (t + c)) OVER (), 0)
       ),
       balanced: variable_smd < 0.1
FROM (
    SELECT variable: 'race',
           coalesce('race=' || race, 'race is null') AS level,
           n_treated: count(*) FILTER (beta_blocker = 1),
           n_control: count(*) FILTER (beta_blocker = 0),
           t: n_treated / nullif(sum(n_treated) OVER (), 0),
           c: n_control / nullif(sum(n_control) OVER (), 0)
    FROM analysis_table
    GROUP BY race
)
