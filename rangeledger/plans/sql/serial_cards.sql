-- The live cards with their serials as numbers.
SELECT * REPLACE (nullif(pin, '') AS pin),
       CASE WHEN regexp_full_match(trim(icc, ' '), '[0-9]{1,10}') THEN trim(icc, ' ')::BIGINT END AS serial
FROM cards
