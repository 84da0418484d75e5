-- Completes a table named cells, whose last four columns are a two-by-two table. The normal tail
-- is Craig's integral by the midpoint rule, or the start of its Taylor series near zero.
SELECT * EXCLUDE (counts, log_ratio, error, z),
       exp(log_ratio) AS odds_ratio,
       exp(log_ratio - 1.959963984540054 * error) AS ci_low,
       exp(log_ratio + 1.959963984540054 * error) AS ci_high,
       IF(z < 0.02, 1 - sqrt(2 / pi()) * (z - z ** 3 / 6 + z ** 5 / 40),
          list_avg([exp(-0.5 * (z / sin((k + 0.5) * pi() / 4000)) ** 2) FOR k IN range(2000)]))
           AS p_value
FROM (
    SELECT *, ln(counts[1] / counts[2]) - ln(counts[3] / counts[4]) AS log_ratio,
           sqrt(1 / counts[1] + 1 / counts[2] + 1 / counts[3] + 1 / counts[4]) AS error,
           abs(log_ratio / error) AS z
    FROM (
        SELECT *, [nullif(cell, 0) FOR cell IN [*COLUMNS('^(treated|control)_')]] AS counts
        FROM cells
    )
)
