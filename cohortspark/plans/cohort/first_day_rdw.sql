-- uses: baseline_labs
SELECT stay_id, min(valuenum) AS rdw FROM baseline_labs WHERE test = 'rdw' GROUP BY stay_id
