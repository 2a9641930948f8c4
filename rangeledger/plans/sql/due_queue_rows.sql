-- The first ten due rows of every attempt, numbered throughout.
SELECT *, row_number() OVER (ORDER BY activation_id, serial, card_id) AS line,
       TIMESTAMPTZ '2024-06-30 18:00:00+00' AS last_selected,
       (SELECT greatest(max(selection_id), 0) FROM activation_cards) AS last_selection
FROM (
    SELECT activation_id, card_id, serial, msisdn, pin
    FROM queue_rows JOIN card_pins USING (serial)
    WHERE result_code IS NULL AND result_message IS NULL
      AND (last_selected IS NULL OR last_selected < TIMESTAMPTZ '2024-06-30 17:59:30+00')
    QUALIFY row_number() OVER (PARTITION BY activation_id ORDER BY serial, card_id) <= 10
)
