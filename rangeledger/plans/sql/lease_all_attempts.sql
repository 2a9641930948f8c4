SELECT activation_id, card_id, serial, msisdn, pin, last_selected,
       last_selection + min(line) OVER (PARTITION BY activation_id) AS selection_id
FROM due_queue_rows
QUALIFY msisdn IS NOT NULL
