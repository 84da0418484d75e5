-- Every signup with its treatment, its outcome and the first exclusion rule that it meets.
WITH signups AS (
    SELECT row_number() OVER () AS unit, user_id, ts AS started,
           IF(regexp_full_match((try(props::JSON) -> '$.k')::VARCHAR, '-?[0-9]+'),
              least(greatest(try((props ->> '$.k')::DOUBLE), -1e18), 1e18)::BIGINT, NULL) AS k,
           (ts::DATE + ((event_id % 40 + 40) % 40)::INT)::TIMESTAMP AS deadline
    FROM events
    WHERE event_type = 'signup'
), pairs AS (
    SELECT signups.*, ts, event_type, IF(isnan(value), NULL, value) AS value,
           ts BETWEEN started AND started + INTERVAL 1 DAY AS early,
           ts > started + INTERVAL 1 DAY
               AND date_sub('microsecond', started, ts) <= (12 + k::HUGEINT) * 3600000000 AS later
    FROM signups LEFT JOIN events USING (user_id)
)
SELECT bool_or(early AND event_type = 'click') IS TRUE AS treated,
       bool_or(later AND event_type = 'error' AND value >= 25) IS TRUE AS event,
       first(value ORDER BY ts, value)
           FILTER (early AND event_type IN ('view', 'purchase') AND value > 0) AS baseline_value,
       CASE WHEN coalesce(k, 0) < 12 THEN 1
            WHEN baseline_value IS NULL THEN 2
            WHEN baseline_value < 5 THEN 3
            WHEN bool_or(early AND event_type = 'purchase' AND value > 150) THEN 4
            WHEN bool_or(early AND event_type = 'error' AND value >= 25) THEN 5
            WHEN deadline BETWEEN started AND started + INTERVAL 1 DAY THEN 6
            WHEN bool_or(later) IS NOT TRUE THEN 7 END AS removed_at_step
FROM pairs
GROUP BY unit, k, started, deadline
