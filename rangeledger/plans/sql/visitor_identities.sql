WITH RECURSIVE documents AS (
    SELECT visitor_id, 'passport' AS kind, upper(regexp_replace(passport, '[^A-Za-z0-9]', '', 'g')) AS number
    FROM visitors
    UNION ALL
    SELECT visitor_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM visitors
), links AS (
    SELECT a.visitor_id, b.visitor_id AS other
    FROM documents a JOIN documents b USING (kind, number) WHERE length(number) >= 6
), reachable AS (
    SELECT visitor_id, visitor_id AS other FROM visitors
    UNION
    SELECT r.visitor_id, l.other FROM reachable r JOIN links l ON l.visitor_id = r.other
)
SELECT r.visitor_id, min(other) AS person_id, count(DISTINCT other) AS record_count,
       coalesce(sum(size * denomination), 0)::BIGINT AS person_amount
FROM reachable r LEFT JOIN claimed_return_ranges c ON c.visitor_id = other
GROUP BY r.visitor_id
