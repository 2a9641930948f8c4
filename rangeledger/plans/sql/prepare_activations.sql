WITH offenders AS (
    SELECT DISTINCT ON (return_id) return_id, serial, if(c.status = 5, 70001, 70002) AS offence
    FROM returned_serials s JOIN resolve_cards c USING (serial)
    WHERE c.status IS DISTINCT FROM 5
       OR EXISTS (FROM activation_cards q WHERE q.card_id = c.card_id AND q.return_id <> s.return_id)
    ORDER BY serial
), judged AS (
    SELECT call_id, c.return_id, serial, card_count,
           CASE WHEN c.msisdn IS NULL OR c.msisdn NOT BETWEEN 66000000 AND 69999999 THEN 70006
                WHEN matches <> 1 THEN 70007
                WHEN k.code <> 0 THEN 70008
                WHEN EXISTS (FROM activation_cards q WHERE q.return_id = c.return_id
                             AND abs(epoch_us(start_date) - epoch_us(call_ts)) < 30000000) THEN 70005
                WHEN r.status IS DISTINCT FROM 150 THEN 70003
                WHEN complete THEN 70004
                ELSE coalesce(offence, 0) END AS code
    FROM distinct_calls c
    JOIN subscribers_as_of USING (call_id)
    LEFT JOIN card_returns r USING (return_id)
    LEFT JOIN return_totals USING (return_id)
    LEFT JOIN return_conflicts k USING (return_id)
    LEFT JOIN activation_progress USING (return_id)
    LEFT JOIN offenders USING (return_id)
    WHERE kind = 'activate'
)
SELECT call_id, return_id, code, if(code IN (70001, 70002), serial, NULL) AS bad_serial,
       if(code = 0, card_count, NULL) AS card_count
FROM judged
