-- The audit event of each check call, without the note, which is prose.
SELECT call_id, call_ts AS logged_at, user_id, session_id,
       CASE WHEN code = 10006 THEN 651 WHEN code <> 0 THEN 1001
            WHEN fraud_count = 0 THEN 400 WHEN plain_count = 0 THEN 410 ELSE 420 END AS action,
       code
FROM check_ranges
JOIN distinct_calls USING (call_id)
JOIN resolve_users USING (call_id)
LEFT JOIN range_profiles USING (call_id)
