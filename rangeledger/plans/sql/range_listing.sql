SELECT return_id, position, printf('%010d', range_min) AS icc_min, printf('%010d', range_max) AS icc_max,
       denomination, size AS card_count, size * denomination AS amount, nullif(count(serial), 0) AS fraud_count
FROM proper_return_ranges LEFT JOIN serial_frauds ON serial BETWEEN range_min AND range_max
GROUP BY ALL
