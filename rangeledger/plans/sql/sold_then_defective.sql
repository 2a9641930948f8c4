SELECT c.card_id, c.serial, c.version, own.start_date, own.end_date, c.user_id
FROM serial_cards c
JOIN card_history own ON own.card_id = c.card_id AND own.version = c.version
JOIN card_history earlier ON earlier.card_id = c.card_id AND earlier.version = c.version::BIGINT - 1
WHERE c.status = 10 AND own.status = 10 AND earlier.status = 5
