SELECT return_id, position, card_id, serial, c.status, lot
FROM proper_return_ranges LEFT JOIN serial_cards c ON serial BETWEEN range_min AND range_max
