WITH marked AS (
    SELECT lot, status, serial,
           EXISTS (FROM stock_ranges WHERE c.serial BETWEEN range_min AND range_max) AS stocked,
           EXISTS (FROM serial_frauds f WHERE f.serial = c.serial) AS reported,
           EXISTS (FROM claimed_return_ranges WHERE c.serial BETWEEN range_min AND range_max) AS claimed
    FROM serial_cards c
)
SELECT lot, price, count(*) AS card_count, count(*) FILTER (stocked) AS in_warehouse,
       count(*) FILTER (reported) AS fraud, count(*) FILTER (claimed) AS returned,
       count(serial) FILTER (status = 5 AND NOT (stocked OR reported OR claimed)) AS outstanding,
       outstanding * price AS liability
FROM marked LEFT JOIN code_lists ON kind = 'LOT' AND code = lot
GROUP BY lot, price
