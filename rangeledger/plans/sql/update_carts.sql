WITH counted AS (
    SELECT * FROM asked_ranges a JOIN check_ranges USING (call_id)
    WHERE code = 0 AND 1 = (
        SELECT count(*) FROM distinct_calls l
        WHERE l.kind = 'logon' AND l.session_id = a.session_id
          AND l.call_ts BETWEEN a.call_ts - INTERVAL 168 HOUR AND a.call_ts)
)
SELECT session_id, range_min, range_max, call_id, label, price, card_count, amount
FROM counted c
WHERE NOT EXISTS (
    FROM counted o
    WHERE o.session_id = c.session_id AND o.range_min <= c.range_min AND c.range_max <= o.range_max
      AND (o.size > c.size OR o.turn > c.turn))
