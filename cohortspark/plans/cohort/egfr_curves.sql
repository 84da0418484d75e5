-- Each stay's CKD-EPI 2021 curve: its knot, its exponent below the knot and its rate at the knot.
SELECT stay_id, knot, slope,
       IF(isfinite(admission_age), 142 * factor * 0.9938 ** admission_age, NULL) AS at_knot
FROM icustay_detail
JOIN (VALUES (true, 0.7e0, -0.241e0, 1.012e0), (false, 0.9e0, -0.302e0, 1e0))
     AS sex(female, knot, slope, factor)
  ON female = (gender IS NOT DISTINCT FROM 'F')
