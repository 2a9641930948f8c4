SELECT c.call_id, session_id, c.range_min, c.range_max, count(*) AS containers,
       first(o.call_id ORDER BY o.size DESC, o.call_id) AS outer_call_id
FROM asked_ranges c JOIN asked_ranges o USING (session_id)
WHERE c.size > 0 AND o.call_id <> c.call_id AND o.range_min <= c.range_min AND c.range_max <= o.range_max
GROUP BY ALL
