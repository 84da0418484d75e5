-- uses: cohort, outcome, doses
WITH at_risk AS (
    SELECT stay_id, subject_id, icu_intime, first_aki_time,
           coalesce(first_aki_time, icu_outtime) AS until,
           unnest(range(1, date_diff('day', icu_intime, icu_outtime) + 2))::INT AS followup_day
    FROM cohort JOIN outcome USING (stay_id)
), days AS (
    SELECT *, icu_intime + to_days(followup_day) AS day_start FROM at_risk WHERE day_start < until
), given AS (
    SELECT stay_id, starttime FROM doses WHERE regexp_matches(name, 'labetalol|metoprolol|esmolol')
), results AS (
    SELECT subject_id, charttime, valuenum
    FROM labevents JOIN d_items USING (itemid)
    WHERE lower(label) = 'creatinine' AND isfinite(valuenum) AND valuenum > 0
), latest AS (
    SELECT *
    FROM days JOIN results USING (subject_id)
    WHERE charttime BETWEEN icu_intime AND day_start
    QUALIFY row_number() OVER (
        PARTITION BY stay_id, followup_day ORDER BY charttime DESC, valuenum
    ) = 1
)
SELECT stay_id, followup_day, day_start,
       least(day_start + INTERVAL 1 DAY, until) AS day_end,
       (day_end IS NOT DISTINCT FROM first_aki_time)::INT AS aki,
       EXISTS (
           FROM given WHERE stay_id = latest.stay_id
                        AND starttime BETWEEN day_start - INTERVAL 1 DAY AND day_start
       )::INT AS on_beta_blocker,
       EXISTS (
           FROM given WHERE stay_id = latest.stay_id AND starttime BETWEEN icu_intime AND day_start
       )::INT AS ever_beta_blocker,
       valuenum AS creatinine, charttime AS creatinine_time
FROM latest
