-- The live cards whose serial is not reported as fraud.
SELECT * FROM serial_cards ANTI JOIN serial_frauds USING (serial) WHERE serial IS NOT NULL
