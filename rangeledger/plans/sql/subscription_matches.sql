-- Each call with every subscription that was in force on its phone number.
SELECT call_id, s.*, count(*) OVER (PARTITION BY call_id) AS matches
FROM distinct_calls c
JOIN subscriptions s ON s.msisdn = c.msisdn AND call_ts BETWEEN stime AND etime - INTERVAL 1 SECOND
