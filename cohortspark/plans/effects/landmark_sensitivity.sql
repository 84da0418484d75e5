-- uses: eligible_stays, egfr_curves, doses
-- then: odds_ratio_estimates
WITH candidates AS (
    SELECT *, icu_intime + to_hours(landmark_hours) AS landmark
    FROM (SELECT *, unnest([12, 24, 48]) AS landmark_hours FROM icustay_detail)
    JOIN egfr_curves USING (stay_id)
    SEMI JOIN eligible_stays USING (stay_id)
), measured AS (
    SELECT *,
           (SELECT first(valuenum ORDER BY charttime, valuenum)
            FROM labevents e JOIN d_items USING (itemid)
            WHERE e.subject_id = s.subject_id AND charttime BETWEEN icu_intime AND landmark
              AND lower(label) = 'creatinine' AND valuenum > 0 AND isfinite(valuenum)
           ) / knot AS ratio,
           (SELECT max((aki_stage >= 1) IS TRUE)::INT FROM kdigo_stages e
            WHERE e.stay_id = s.stay_id AND charttime > landmark AND charttime <= icu_outtime
           ) AS aki,
           EXISTS (FROM doses e
                   WHERE e.stay_id = s.stay_id AND starttime BETWEEN icu_intime AND landmark
                     AND regexp_matches(name, 'labetalol|metoprolol|esmolol')) AS treated
    FROM candidates s
), members AS (
    FROM measured s
    WHERE date_trunc('hour', icu_outtime) >= date_trunc('hour', landmark)
      AND at_knot * ratio ** IF(ratio < 1, slope, -1.2) >= 15
      AND (dod::TIMESTAMP BETWEEN icu_intime AND landmark) IS NOT TRUE
      AND aki IS NOT NULL
      AND NOT EXISTS (
          FROM (SELECT stay_id, charttime FROM organ_support WHERE dialysis_active = 1
                UNION ALL SELECT stay_id, charttime FROM kdigo_stages WHERE aki_stage >= 1) e
          WHERE e.stay_id = s.stay_id AND charttime BETWEEN icu_intime AND landmark)
)
SELECT landmark_hours, count(stay_id) AS n,
       count(*) FILTER (treated AND aki = 1) AS treated_aki,
       count(*) FILTER (treated AND aki = 0) AS treated_no_aki,
       count(*) FILTER (NOT treated AND aki = 1) AS control_aki,
       count(*) FILTER (NOT treated AND aki = 0) AS control_no_aki
FROM unnest([12, 24, 48]) AS listed(landmark_hours) LEFT JOIN members USING (landmark_hours)
GROUP BY landmark_hours
