-- The worth of every serial that has one.
SELECT DISTINCT ON (serial) serial, denomination, source
FROM (
    SELECT serial, balance AS denomination, 'card' AS source, 1 AS rank FROM sole_cards WHERE balance <> 0
    UNION ALL
    SELECT serial, price, 'lot', 2 FROM sole_cards JOIN code_lists ON kind = 'LOT' AND code = lot WHERE price <> 0
    UNION ALL
    SELECT serial, coalesce(min(price), 0), 'fraud', 3 FROM serial_frauds GROUP BY serial HAVING count(*) = 1
)
ORDER BY rank
