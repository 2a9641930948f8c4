WITH judged AS (
    SELECT *, kind IN ('logon', 'check', 'stage', 'create') AND session_id IS NOT NULL
              OR kind IN ('change', 'activate') AND return_id IS NOT NULL
              OR kind = 'result' AND card_id IS NOT NULL
              OR kind = 'find' AND coalesce(msisdn, visitor_id) IS NOT NULL AS sound
    FROM distinct_calls
)
SELECT nullif(kind, '') AS kind, time_bucket(INTERVAL 1 HOUR, call_ts, 'UTC') AS hour_start,
       count(*) FILTER (sound) AS landed, count(*) FILTER (NOT sound) AS quarantined, max(call_id) AS last_call_id
FROM judged
GROUP BY ALL
