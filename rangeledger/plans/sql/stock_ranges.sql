-- The proper warehouse ranges.
SELECT * FROM warehouse_ranges WHERE 0 <= range_min AND range_min <= range_max AND range_max <= 9999999999
