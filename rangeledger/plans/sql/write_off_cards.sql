SELECT w.return_id,
       CASE WHEN count(c.serial) = 0 THEN 50901
            WHEN bool_and((source = 'live' OR c.status IN (9, 10)) IS TRUE) THEN 0 ELSE 50915 END AS code,
       count(c.serial) AS total, count(*) FILTER (c.status = 10) AS already,
       count(*) FILTER (source = 'live' OR c.status IN (9, 10)) AS reached
FROM (SELECT DISTINCT return_id FROM desk_calls WHERE kind = 'change' AND status = 300 AND return_id IS NOT NULL) w
LEFT JOIN returned_serials s ON s.return_id = w.return_id AND s.status <> 400
LEFT JOIN resolve_cards c ON c.serial = s.serial
GROUP BY w.return_id
