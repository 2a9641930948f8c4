WITH marked AS (
    SELECT DISTINCT ON (serial) serial, lot, status, serial IN (SELECT serial FROM serial_frauds) AS fraud
    FROM serial_cards WHERE serial IS NOT NULL ORDER BY card_id
)
SELECT min(serial) AS run_min, max(serial) AS run_max, count(*) AS card_count, lot, status, fraud
FROM (SELECT *, serial - row_number() OVER (PARTITION BY lot, status, fraud ORDER BY serial) AS run FROM marked)
GROUP BY lot, status, fraud, run
