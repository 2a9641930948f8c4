WITH traced AS (
    SELECT return_id, first_date AS created_at, serial,
           (SELECT first(h.status ORDER BY version DESC) FROM card_history h
            WHERE h.card_id = c.card_id AND c.source <> 'unknown' AND h.start_date <= first_date) AS past
    FROM (SELECT DISTINCT return_id, serial FROM returned_serials WHERE status <> 400)
    JOIN history_ends USING (return_id)
    JOIN resolve_cards c USING (serial)
), classed AS (
    SELECT *, CASE WHEN serial IN (SELECT serial FROM serial_frauds) THEN 'fraud' WHEN past IS NULL THEN 'untraced'
                   WHEN past = 5 THEN 'sold' WHEN past = 10 THEN 'defective' WHEN past IN (2, 3) THEN 'unsold'
                   WHEN past IN (6, 9) THEN 'spent' ELSE 'other' END AS class
    FROM traced
)
SELECT return_id, created_at, count(*) AS total, count(*) FILTER (class = 'fraud') AS fraud,
       count(*) FILTER (class = 'untraced') AS untraced, count(*) FILTER (class = 'sold') AS sold,
       count(*) FILTER (class = 'defective') AS defective, count(*) FILTER (class = 'unsold') AS unsold,
       count(*) FILTER (class = 'spent') AS spent, count(*) FILTER (class = 'other') AS other,
       min(serial) FILTER (class IN ('unsold', 'spent')) AS first_bad_serial
FROM classed
GROUP BY ALL
