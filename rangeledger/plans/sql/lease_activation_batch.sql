SELECT activation_id, card_id, serial, msisdn, pin, last_selected, last_selection + 1 AS selection_id
FROM due_queue_rows
QUALIFY activation_id = min(activation_id) OVER () AND msisdn IS NOT NULL
