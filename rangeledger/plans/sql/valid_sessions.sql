SELECT session_id, max(call_ts) AS last_logon, count(*) = 1 AS may_check,
       bool_or(call_day = DATE '2024-06-30') AS may_stage,
       count(*) FILTER (call_day = DATE '2024-06-30') = 1 AS may_create
FROM distinct_calls
WHERE kind = 'logon' AND session_id IS NOT NULL
  AND call_ts BETWEEN TIMESTAMPTZ '2024-06-23 18:00:00+00' AND TIMESTAMPTZ '2024-06-30 18:00:00+00'
GROUP BY session_id
