-- The asked ranges whose cards are inspected.
SELECT * FROM asked_ranges WHERE size BETWEEN 1 AND 10000
