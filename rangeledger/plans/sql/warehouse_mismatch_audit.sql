SELECT range_min, range_max, range_max - range_min + 1 AS size,
       count(*) FILTER (status <> 2) AS mismatches, mismatches > 0 AS alert
FROM stock_ranges LEFT JOIN serial_cards ON serial BETWEEN range_min AND range_max
GROUP BY range_min, range_max
