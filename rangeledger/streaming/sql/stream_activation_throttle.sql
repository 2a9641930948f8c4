WITH RECURSIVE requests AS (
    SELECT call_id, return_id, call_ts, row_number() OVER (PARTITION BY return_id ORDER BY turn) AS place
    FROM distinct_calls WHERE kind = 'activate' AND return_id IS NOT NULL
), judged AS (
    SELECT call_id, return_id, place, {id: call_id, ts: call_ts} AS accepted FROM requests WHERE place = 1
    UNION ALL
    SELECT r.call_id, r.return_id, r.place,
           if(r.call_ts < accepted.ts + INTERVAL 30 SECOND, accepted, {id: r.call_id, ts: r.call_ts})
    FROM judged j JOIN requests r ON r.return_id = j.return_id AND r.place = j.place + 1
)
SELECT call_id, return_id, if(accepted.id = call_id, 0, 70005) AS code, nullif(accepted.id, call_id) AS blocked_by
FROM judged
