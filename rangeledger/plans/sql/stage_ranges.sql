WITH stagings AS (
    SELECT *, (low = 0 AND high = 0) IS TRUE AS clears,
           (SELECT max(l.call_day) FROM distinct_calls l
            WHERE l.kind = 'logon' AND l.session_id = s.session_id AND l.call_ts <= s.call_ts) AS logon_day
    FROM distinct_calls s WHERE kind = 'stage'
)
SELECT call_id, session_id, low AS range_min, high AS range_max,
       CASE WHEN clears THEN 0 WHEN logon_day IS NULL THEN 81002 WHEN logon_day < call_day THEN 81003 ELSE 0 END AS code,
       code = 0 AND NOT clears
           AND NOT EXISTS (FROM stagings c WHERE c.clears AND c.session_id = s.session_id AND c.turn > s.turn) AS staged
FROM stagings s
