WITH expired AS (
    SELECT session_id FROM distinct_calls WHERE kind = 'logon'
    GROUP BY session_id HAVING max(call_day) < DATE '2024-06-23'
)
SELECT call_id, kind, session_id, call_ts
FROM distinct_calls c
WHERE kind = 'logon' AND call_day >= DATE '2024-06-23'
   OR kind IN ('stage', 'check') AND NOT EXISTS (FROM expired e WHERE e.session_id = c.session_id)
