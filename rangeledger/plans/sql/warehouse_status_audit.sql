SELECT range_no, range_min, range_max, status, name AS status_name, count(*) AS card_count
FROM (SELECT range_min, row_number() OVER (ORDER BY range_min) AS range_no FROM warehouse_ranges)
JOIN stock_ranges USING (range_min)
JOIN serial_cards ON serial BETWEEN range_min AND range_max
LEFT JOIN code_names ON kind = 'CARD_STATUS' AND code = status
GROUP BY ALL
