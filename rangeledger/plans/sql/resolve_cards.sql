WITH archived AS (
    SELECT card_id, status, try_cast(trim(archived_icc, ' ') AS BIGINT) AS serial
    FROM card_history
    WHERE regexp_full_match(trim(archived_icc, ' '), '[0-9]{1,10}') AND end_date > TIMESTAMPTZ '2024-07-01 18:00:00+00'
    QUALIFY count(*) OVER (PARTITION BY serial) = 1
)
SELECT s.serial,
       CASE WHEN l.card_id IS NOT NULL THEN 'live' WHEN a.card_id IS NOT NULL THEN 'archive' ELSE 'unknown' END AS source,
       coalesce(l.card_id, a.card_id, 0) AS card_id,
       CASE source WHEN 'live' THEN l.status WHEN 'archive' THEN a.status ELSE 0 END AS status
FROM (SELECT DISTINCT serial FROM returned_serials) s
LEFT JOIN sole_cards l ON l.serial = s.serial
LEFT JOIN archived a ON a.serial = s.serial
