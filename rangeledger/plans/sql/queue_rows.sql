-- The activation queue with empty text as null.
SELECT * REPLACE (nullif(result_code, '') AS result_code, nullif(result_message, '') AS result_message)
FROM activation_cards
