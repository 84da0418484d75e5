-- uses: analysis_table
-- Normal tails are Craig's integral by the midpoint rule, or their Taylor series near zero.
WITH races AS (
    SELECT a: (count(*) FILTER (beta_blocker = 1 AND aki = 1))::DOUBLE,
           b: (count(*) FILTER (beta_blocker = 1 AND aki = 0))::DOUBLE,
           c: (count(*) FILTER (beta_blocker = 0 AND aki = 1))::DOUBLE,
           d: (count(*) FILTER (beta_blocker = 0 AND aki = 0))::DOUBLE,
           size: count(*), p: (a + d) / size, q: (b + c) / size, r: a * d / size, s: b * c / size,
           informative: (a + b) * (c + d) * (a + c) * (b + d) > 0
    FROM analysis_table
    GROUP BY race
), pooled AS (
    SELECT n: coalesce(sum(size), 0)::BIGINT, n_strata: count(*),
           n_informative: count(*) FILTER (informative),
           all_r: nullif(sum(r), 0), all_s: nullif(sum(s), 0), odds_ratio: all_r / all_s,
           error: sqrt(sum(p * r) / (2 * all_r ** 2) + sum(p * s + q * r) / (2 * all_r * all_s)
                       + sum(q * s) / (2 * all_s ** 2))
    FROM races
), expected AS (
    SELECT linear: odds_ratio * (b + c) + a + d,
           gap: a * d - odds_ratio * b * c,
           excess: 2 * gap / (linear + sqrt(linear ** 2 + 4 * (odds_ratio - 1) * gap)),
           spread: 1 / (1 / (a - excess) + 1 / (b + excess) + 1 / (c + excess) + 1 / (d - excess))
    FROM races, pooled
    WHERE informative AND n_informative > 1
), tested AS (
    SELECT *, freedom: n_informative - 1,
           tails: [IF(z < 0.02, 1 - sqrt(2 / pi()) * (z - z ** 3 / 6 + z ** 5 / 40),
                      list_avg([exp(-0.5 * (z / sin((k + 0.5) * pi() / 4000)) ** 2)
                                FOR k IN range(2000)]))
                   FOR z IN [abs(ln(odds_ratio) / error), sqrt(heterogeneity)]]
    FROM pooled,
         (SELECT heterogeneity: sum(excess ** 2 / spread) - sum(excess) ** 2 / sum(spread)
          FROM expected)
)
SELECT n, n_strata, n_informative, odds_ratio,
       ci_low: odds_ratio * exp(-1.959963984540054 * error),
       ci_high: odds_ratio * exp(1.959963984540054 * error),
       p_value: tails[1],
       heterogeneity,
       heterogeneity_p: freedom % 2 * tails[2] + coalesce(list_sum([
           exp((freedom / 2 - k - 1) * ln(nullif(heterogeneity, 0) / 2) - heterogeneity / 2
               - lgamma(freedom / 2 - k))
           FOR k IN range(freedom // 2)
       ]), 0)
FROM tested
