-- The fraud reports that name a serial.
SELECT *, try_cast(trim(icc, ' ') AS BIGINT) AS serial
FROM fraud_cards
WHERE regexp_full_match(trim(icc, ' '), '[0-9]{1,10}')
