SELECT return_id, count(serial) AS total, count(*) FILTER (c.status IN (9, 10)) AS written_off,
       count(*) FILTER (c.status = 5) AS still_sold,
       count(*) FILTER (source <> 'unknown' AND (c.status IN (5, 9, 10)) IS NOT TRUE) AS other,
       count(*) FILTER (source = 'unknown') AS not_found,
       min(serial) FILTER ((c.status IN (9, 10)) IS NOT TRUE) AS first_bad_serial
FROM card_returns r
LEFT JOIN (SELECT DISTINCT return_id, serial FROM returned_serials) USING (return_id)
LEFT JOIN resolve_cards c USING (serial)
WHERE r.status = 300
GROUP BY return_id
