-- uses: baseline_labs
SELECT stay_id, charttime, valuenum AS baseline_creat
FROM baseline_labs
WHERE test = 'creatinine' AND valuenum > 0
QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY charttime, valuenum) = 1
