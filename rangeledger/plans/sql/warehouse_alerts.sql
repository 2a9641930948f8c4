SELECT call_id, a.range_min, a.range_max, count(*) AS stock_ranges,
       min(greatest(a.range_min, w.range_min)) AS first_serial
FROM asked_ranges a JOIN stock_ranges w ON a.range_min <= w.range_max AND w.range_min <= a.range_max
WHERE size > 0
GROUP BY ALL
