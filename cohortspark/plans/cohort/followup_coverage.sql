-- uses: follow_up_assessments
SELECT stay_id, count(DISTINCT charttime) AS n_times, max(charttime) AS last_time,
       CASE WHEN count(charttime) = 0 THEN 'no_data'
            WHEN max(aki_stage) >= 1 THEN 'event'
            ELSE 'no_event' END AS status
FROM icustay_detail LEFT JOIN follow_up_assessments USING (stay_id)
GROUP BY stay_id
