SELECT card_id, 'no_current_version' AS fault FROM cards ANTI JOIN card_history USING (card_id, version)
UNION
SELECT card_id, 'status_mismatch' FROM cards c JOIN card_history h USING (card_id, version)
WHERE c.status IS DISTINCT FROM h.status
UNION
SELECT card_id, 'stale_version' FROM cards c JOIN card_history h USING (card_id) WHERE h.version > c.version
UNION
SELECT card_id, 'version_gap' FROM card_history
QUALIFY version <> row_number() OVER (PARTITION BY card_id ORDER BY version)
UNION
SELECT card_id, 'overlap' FROM card_history
QUALIFY end_date > lead(start_date) OVER (PARTITION BY card_id ORDER BY version)
UNION
SELECT card_id, 'orphan' FROM card_history ANTI JOIN cards USING (card_id)
GROUP BY card_id HAVING count(nullif(archived_icc, '')) = 0
