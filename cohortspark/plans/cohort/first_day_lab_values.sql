-- uses: baseline_labs
SELECT stay_id, itemid, count(DISTINCT labevent_id) AS n_results, min(charttime) AS earliest_time,
       first(valuenum ORDER BY charttime, valuenum) AS earliest_value,
       min(valuenum) AS lowest_value, max(valuenum) AS highest_value
FROM baseline_labs
GROUP BY stay_id, itemid
