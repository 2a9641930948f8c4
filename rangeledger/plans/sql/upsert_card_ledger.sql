SELECT card_id, serial, held.return_id, held.inserted_by, held.updated_by
FROM ledger_states
QUALIFY place = max(place) OVER (PARTITION BY card_id) AND held IS NOT NULL
