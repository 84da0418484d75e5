-- uses: follow_up_assessments
-- The outcome of every stay that was assessed in follow-up, in the cohort or not.
SELECT stay_id, (onset IS NOT NULL)::INT AS aki, onset AS first_aki_time, worst AS max_aki_stage,
       date_sub('hour', date_trunc('hour', icu_intime),
                date_trunc('hour', ifnull(onset, icu_outtime))) - 24 AS hours_to_event
FROM icustay_detail JOIN (
    SELECT stay_id, min(charttime) FILTER (aki_stage >= 1) AS onset,
           max(aki_stage) FILTER (aki_stage >= 1) AS worst
    FROM follow_up_assessments
    GROUP BY stay_id
) USING (stay_id)
