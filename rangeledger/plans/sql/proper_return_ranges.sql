-- The proper ranges of all returns.
SELECT *, range_max - range_min + 1 AS size
FROM listed_return_ranges
WHERE 0 <= range_min AND range_min <= range_max AND range_max <= 9999999999
