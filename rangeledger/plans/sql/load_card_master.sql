SELECT card_id, serial,
       CASE WHEN serial IS NULL THEN 'no_serial'
            WHEN count(*) OVER (PARTITION BY serial) > 1 THEN 'shared_serial' ELSE 'loaded' END AS outcome,
       status, lot, balance, pin, version, user_id
FROM serial_cards
