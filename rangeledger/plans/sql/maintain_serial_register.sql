WITH versions AS (
    SELECT card_id, status, end_date, try_cast(trim(archived_icc, ' ') AS BIGINT) AS serial
    FROM card_history
    WHERE regexp_full_match(trim(archived_icc, ' '), '[0-9]{1,10}')
), archived AS (
    SELECT * FROM versions WHERE end_date > TIMESTAMPTZ '2024-07-01 18:00:00+00'
    QUALIFY count(*) OVER (PARTITION BY serial) = 1
), known AS (
    SELECT serial FROM serial_cards WHERE serial IS NOT NULL
    UNION SELECT serial FROM serial_frauds
    UNION SELECT serial FROM versions
)
SELECT k.serial,
       CASE WHEN l.card_id IS NOT NULL THEN 'live' WHEN a.card_id IS NOT NULL THEN 'archive' ELSE 'unknown' END AS source,
       coalesce(l.card_id, a.card_id, 0) AS card_id,
       CASE WHEN l.card_id IS NOT NULL THEN l.status WHEN a.card_id IS NOT NULL THEN a.status ELSE 0 END AS status,
       CASE WHEN l.card_id IS NOT NULL THEN l.pin ELSE '0' END AS pin,
       coalesce(w.denomination, -1) AS denomination,
       (SELECT count(*) FROM serial_cards c WHERE c.serial = k.serial) AS live_cards,
       (SELECT count(*) FROM serial_frauds f WHERE f.serial = k.serial) AS fraud_rows,
       (SELECT count(*) FROM refresh_returnable_defective r WHERE r.serial = k.serial) AS returnable
FROM known k
LEFT JOIN sole_cards l ON l.serial = k.serial
LEFT JOIN archived a ON a.serial = k.serial
LEFT JOIN serial_worths w ON w.serial = k.serial
