WITH creates AS (
    SELECT * FROM distinct_calls WHERE kind = 'create'
), listed AS (
    SELECT * FROM parse_range_lists WHERE code = 0
), confirmed AS (
    SELECT c.call_id, s.range_min, s.range_max
    FROM creates c
    JOIN stage_ranges s ON s.session_id = c.session_id AND s.code = 0
    JOIN distinct_calls t ON t.call_id = s.call_id
    WHERE t.turn < c.turn AND NOT EXISTS (
        FROM distinct_calls x
        WHERE x.kind = 'stage' AND x.low = 0 AND x.high = 0 AND x.session_id = c.session_id
          AND x.turn BETWEEN t.turn AND c.turn)
), counts AS (
    SELECT call_id,
           (SELECT count(*) FROM distinct_calls l
            WHERE l.kind = 'logon' AND l.session_id = c.session_id AND l.call_day = c.call_day
              AND l.call_ts <= c.call_ts) AS logons,
           (SELECT count(*) FROM listed WHERE listed.call_id = c.call_id) AS submitted,
           (SELECT count(*) FROM confirmed WHERE confirmed.call_id = c.call_id) AS staged,
           (SELECT count(*) FROM listed JOIN confirmed USING (call_id, range_min, range_max)
            WHERE listed.call_id = c.call_id) AS matched
    FROM creates c
)
SELECT call_id,
       CASE WHEN logons <> 1 THEN 82001 WHEN submitted > 0 AND submitted = staged AND staged = matched THEN 0
            ELSE 82002 END AS code,
       submitted, staged, matched
FROM counts
