WITH missing AS (
    SELECT coalesce((SELECT max(range_max) + 1 FROM stock_ranges WHERE range_max < serial), 0) AS gap_min,
           coalesce((SELECT min(range_min) - 1 FROM stock_ranges WHERE range_min > serial), 9999999999) AS gap_max,
           lot, serial
    FROM serial_cards ANTI JOIN stock_ranges ON serial BETWEEN range_min AND range_max
    WHERE status = 2 AND serial IS NOT NULL
)
SELECT gap_min, gap_max, lot, min(serial) AS first_serial, max(serial) AS last_serial, count(*) AS card_count,
       sum(price)::BIGINT AS face_value
FROM missing LEFT JOIN code_lists ON kind = 'LOT' AND code = lot
GROUP BY ALL
