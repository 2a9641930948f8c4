SELECT call_id,
       printf('%010d - %010d;%s;%d;%d;%d', range_min, range_max, coalesce(label, ''), price, card_count, amount) AS record
FROM check_ranges JOIN asked_ranges USING (call_id)
WHERE code = 0
