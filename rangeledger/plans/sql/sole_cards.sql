-- The live cards that have their serial to themselves.
SELECT * FROM serial_cards WHERE serial IS NOT NULL QUALIFY count(*) OVER (PARTITION BY serial) = 1
