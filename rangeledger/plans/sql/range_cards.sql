SELECT call_id, serial, name AS status_name, coalesce(balance, 0) AS balance, false AS suspect
FROM checkable_ranges
JOIN plain_cards p ON serial BETWEEN range_min AND range_max
LEFT JOIN code_names n ON n.kind = 'CARD_STATUS' AND n.code = p.status
UNION
SELECT call_id, serial, nullif(status_text, ''), price, true
FROM checkable_ranges JOIN serial_frauds ON serial BETWEEN range_min AND range_max
