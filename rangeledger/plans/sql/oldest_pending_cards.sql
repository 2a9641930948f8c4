SELECT activation_id, card_id, return_id, serial, msisdn, pin
FROM activation_cards JOIN card_pins USING (serial)
WHERE return_id = (SELECT return_id FROM queue_rows WHERE result_code IS NULL OR result_message IS NULL
                   ORDER BY activation_id, card_id LIMIT 1)
ORDER BY serial, activation_id, card_id
LIMIT 10
