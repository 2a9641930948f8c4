WITH RECURSIVE moves AS (
    SELECT call_id, return_id, status, has_sales, has_security, has_finance, has_it,
           row_number() OVER (PARTITION BY return_id ORDER BY turn) AS place
    FROM distinct_calls JOIN role_flags USING (call_id)
    WHERE kind = 'change' AND status NOT IN (-1, 0)
), replayed(call_id, return_id, place, status_before, code, status_after) AS (
    SELECT NULL::BIGINT, return_id, 0::BIGINT, status, 0, status FROM card_returns
    UNION ALL
    SELECT m.call_id, m.return_id, m.place, r.status_after,
           CASE WHEN m.status = r.status_after THEN 30001
                WHEN e.old_status IS NULL
                     AND NOT (has_it AND r.status_after IN (300, 400) AND m.status IN (100, 200)) THEN 30004
                WHEN [r.status_after, m.status] IN ([100, 150], [150, 100]) AND NOT has_security THEN 30034
                WHEN m.status = 200 AND NOT has_finance THEN 30035
                WHEN m.status = 300 AND NOT has_sales AND NOT has_finance THEN 30036
                WHEN r.status_after = 300 AND NOT has_sales THEN 30037
                ELSE 0 END AS verdict,
           if(verdict = 0, m.status, r.status_after)
    FROM replayed r
    JOIN moves m ON m.return_id = r.return_id AND m.place = r.place + 1
    LEFT JOIN workflow_edges e ON e.old_status = r.status_after AND e.new_status = m.status
)
SELECT * EXCLUDE (place) FROM replayed WHERE place > 0
