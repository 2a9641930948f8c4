-- The events of append_workflow_events, without their free-text notes.
WITH tried AS (
    SELECT call_id, position, p.old_status = 300 AS restoring, r.status AS before,
           CASE WHEN r.source <> 'live' THEN r.status WHEN NOT restoring THEN 10
                WHEN r.status = 10 THEN coalesce(h.status, 10) ELSE r.status END AS afterwards
    FROM change_returns v
    JOIN resolve_patches p USING (call_id)
    JOIN returned_serials s ON s.return_id = v.return_id
    JOIN resolve_cards r ON r.serial = s.serial
    LEFT JOIN cards c ON c.card_id = r.card_id
    LEFT JOIN card_history h ON h.card_id = c.card_id AND h.version = c.version::BIGINT - 1
    WHERE v.code IN (0, 30051, 30052) AND p.old_status NOT IN (400, p.new_status) AND 300 IN (p.old_status, p.new_status)
), counted AS (
    SELECT call_id, position, restoring, count(*) AS total,
           count(*) FILTER (if(restoring, before IS DISTINCT FROM 10, before = 10)) AS already,
           count(*) FILTER (if(restoring, afterwards IS DISTINCT FROM 10, afterwards IN (9, 10))) AS reached
    FROM tried GROUP BY ALL
)
SELECT 'change' AS source, call_id AS source_id, position::BIGINT AS item, call_ts AS logged_at, user_id,
       if(restoring, 1500, 1400) + if(reached = total, 0, 51) AS action,
       CASE WHEN reached = total THEN 0 WHEN restoring THEN 50916 ELSE 50915 END AS code, total, already, reached
FROM counted JOIN distinct_calls USING (call_id) JOIN resolve_users USING (call_id)
UNION ALL
SELECT 'ledger', history_id, card_id, history_date, user_id, 2001, 60001, NULL, NULL, NULL
FROM ledger_states JOIN return_history USING (history_id)
WHERE status = 300 AND held.return_id <> return_id
UNION ALL
SELECT 'stage', call_id, 0, call_ts, user_id, 2001, code, NULL, NULL, NULL
FROM stage_ranges JOIN distinct_calls USING (call_id) JOIN resolve_users USING (call_id)
WHERE code <> 0
