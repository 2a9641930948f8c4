WITH outcomes AS (
    SELECT r.serial, r.status, if(source = 'live' AND r.status = 10, coalesce(h.status, 10), r.status) AS afterwards
    FROM resolve_cards r
    LEFT JOIN cards c ON c.card_id = r.card_id
    LEFT JOIN card_history h ON h.card_id = c.card_id AND h.version = c.version::BIGINT - 1
)
SELECT return_id, CASE WHEN count(serial) = 0 THEN 50901 WHEN bool_or(afterwards = 10) THEN 50916 ELSE 0 END AS code,
       count(serial) AS total, count(serial) FILTER (o.status IS DISTINCT FROM 10) AS already,
       count(serial) FILTER (afterwards IS DISTINCT FROM 10) AS reached
FROM card_returns r LEFT JOIN returned_serials USING (return_id) LEFT JOIN outcomes o USING (serial)
WHERE r.status = 300
  AND return_id IN (SELECT return_id FROM desk_calls WHERE kind = 'change' AND status NOT IN (-1, 0, 300))
GROUP BY return_id
